SELECT accession_number, cik, period, filing_date, amendmenttype, filingmanager_name,
    amendmenttype IS DISTINCT FROM 'NEW HOLDINGS' AS replaces,
    row_number() OVER (PARTITION BY cik, period ORDER BY filing_date, coalesce(amendmentno, 0), accession_number) AS position
FROM dated_submissions
LEFT JOIN loaded_coverpage USING (accession_number)
WHERE submissiontype IN ('13F-HR', '13F-HR/A') AND cik IS NOT NULL AND filing_date IS NOT NULL AND period IS NOT NULL
