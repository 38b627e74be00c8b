SELECT period, code, description, kind, count(*) AS filings, count(DISTINCT cik) AS managers
FROM dated_submissions
JOIN (
    SELECT accession_number, upper(coalesce(filingmanager_stateorcountry, '')) AS code FROM loaded_coverpage
) USING (accession_number)
LEFT JOIN state_codes USING (code)
WHERE cik IS NOT NULL AND period IS NOT NULL
GROUP BY ALL
