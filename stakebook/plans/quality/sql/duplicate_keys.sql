SELECT table_name, accession_number, second_key, count(*) AS n_rows,
    count(DISTINCT row_values) AS n_versions, count(DISTINCT zip_name) AS n_zips,
    first(zip_name ORDER BY load_order) AS kept_zip_name, first(line_no ORDER BY load_order) AS kept_line_no
FROM all_typed_rows
WHERE accession_number IS NOT NULL AND second_key IS NOT NULL
GROUP BY ALL
HAVING n_rows > 1
