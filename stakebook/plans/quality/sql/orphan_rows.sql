SELECT table_name, accession_number, count(*) AS n_rows, first(zip_name ORDER BY load_order) AS first_zip_name
FROM all_loaded_rows
ANTI JOIN loaded_submission USING (accession_number)
GROUP BY ALL
