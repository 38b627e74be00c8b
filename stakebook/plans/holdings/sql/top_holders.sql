SELECT cusip, period,
    row_number() OVER (PARTITION BY cusip, period ORDER BY shares DESC, cik) AS holder_rank,
    cik, manager_name, shares, value_usd,
    shares / sum(shares) OVER (PARTITION BY cusip, period) AS share_of_reported
FROM stock_positions
JOIN (
    SELECT cik, period, last(filingmanager_name ORDER BY position) AS manager_name FROM ordered_filings GROUP BY ALL
) USING (cik, period)
QUALIFY holder_rank <= 10
