SELECT h.*, s.filing_date, s.submissiontype, s.cik, s.periodofreport, s.period,
    h.value::HUGEINT * CASE WHEN s.filing_date < DATE '2023-01-03' THEN 1000 WHEN s.filing_date IS NOT NULL THEN 1 END AS dollars
FROM loaded_infotable h
JOIN dated_submissions s USING (accession_number)
