SELECT accession_number, cik, period, filing_date, position,
    CASE sign(position - max(position) FILTER (replaces) OVER (PARTITION BY cik, period))
        WHEN 0 THEN 'base' WHEN -1 THEN 'superseded' ELSE 'addition'
    END AS role
FROM ordered_filings
