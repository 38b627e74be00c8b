SELECT cusip, coalesce(year::VARCHAR, 'all') AS span, count(*) AS holdings, count(DISTINCT cik) AS holders
FROM (SELECT upper(cusip) AS cusip, year(periodofreport) AS year, cik FROM filed_holdings)
WHERE cusip IS NOT NULL AND year IS NOT NULL AND cik IS NOT NULL
GROUP BY cusip, ROLLUP (year)
