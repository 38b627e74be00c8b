SELECT period,
    count(*) FILTER (position = 1) AS managers,
    count(*) FILTER (position = 1 AND filing_date - period > 45) AS late_managers,
    count(*) FILTER (position = 2) AS amending_managers,
    avg(filing_date - period) FILTER (position = 1) AS mean_days,
    max(filing_date - period) FILTER (position = 1) AS longest_days
FROM ordered_filings
GROUP BY period
