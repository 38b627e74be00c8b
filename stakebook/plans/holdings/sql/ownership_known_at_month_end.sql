WITH newest AS (
    SELECT *
    FROM (SELECT last_day(DATE '2022-01-01' + INTERVAL (range) MONTH) AS as_of FROM range(36))
    JOIN ordered_filings ON filing_date <= as_of
    QUALIFY period = max(period) OVER (PARTITION BY as_of, cik)
), effective AS (
    SELECT * FROM newest
    QUALIFY position >= coalesce(max(position) FILTER (replaces) OVER (PARTITION BY as_of, cik), 0)
), held AS (
    SELECT as_of, cik, period, cusip, sum(shares) AS shares, sum(value_usd) AS value_usd
    FROM effective JOIN filing_positions USING (accession_number)
    WHERE sshprnamttype = 'SH' AND putcall = ''
    GROUP BY ALL
)
SELECT as_of, cusip, count(*) AS holders, sum(shares) AS shares, sum(value_usd) AS value_usd,
    min(period) AS oldest_period, max(period) AS newest_period
FROM held
WHERE held.shares > 0
GROUP BY ALL
