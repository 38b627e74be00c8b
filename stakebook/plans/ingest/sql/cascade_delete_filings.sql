SELECT table_name, count(*) AS rows_before, count(*) FILTER (role = 'superseded') AS rows_deleted,
    rows_before - rows_deleted AS rows_after
FROM all_loaded_rows
LEFT JOIN effective_filings USING (accession_number)
GROUP BY table_name
