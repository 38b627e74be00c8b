SELECT s.filing_date, count(DISTINCT accession_number) AS filings, count(infotable_sk) AS holdings,
    coalesce(sum(dollars), 0)::DECIMAL(38, 0) AS value_usd
FROM loaded_submission s
LEFT JOIN filed_holdings USING (accession_number)
WHERE s.filing_date IS NOT NULL
GROUP BY ALL
