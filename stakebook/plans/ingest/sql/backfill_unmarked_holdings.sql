SELECT * EXCLUDE (marked, window_start, window_end, second_key, load_order)
FROM (SELECT *, zip_name IN (SELECT zip_name FROM import_marks) AS marked FROM typed_infotable)
WHERE accession_number IS NOT NULL AND infotable_sk IS NOT NULL
QUALIFY NOT marked AND row_number() OVER (PARTITION BY accession_number, infotable_sk ORDER BY marked DESC, load_order) = 1
