SELECT table_name, column_name, count(accession_number) AS n_rows, count(accession_number) FILTER (is_null) AS n_null,
    n_null / nullif(n_rows, 0) AS null_share
FROM (SELECT DISTINCT table_name, zip_name, line_no, column_name, is_null FROM all_fields)
LEFT JOIN all_loaded_rows USING (table_name, zip_name, line_no)
GROUP BY table_name, column_name
