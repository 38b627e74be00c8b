SELECT cik, period,
    max(accession_number) FILTER (role = 'base') AS base_accession,
    coalesce(list(accession_number ORDER BY position) FILTER (role = 'addition'), []) AS additions,
    count(*) FILTER (role = 'superseded') AS superseded,
    max(filing_date) AS last_filing_date
FROM effective_filings
GROUP BY cik, period
