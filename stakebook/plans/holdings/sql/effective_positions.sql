SELECT cik, period, cusip, sshprnamttype, putcall,
    sum(shares) AS shares, sum(value_usd) AS value_usd, sum(holdings)::BIGINT AS holdings
FROM filing_positions
JOIN effective_filings USING (accession_number)
WHERE role <> 'superseded'
GROUP BY ALL
