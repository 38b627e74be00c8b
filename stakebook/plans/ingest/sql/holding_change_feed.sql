WITH keyed AS (
    SELECT *, zip_name IN (SELECT zip_name FROM import_marks) AS marked
    FROM typed_infotable WHERE accession_number IS NOT NULL AND infotable_sk IS NOT NULL
), placed AS (
    SELECT DISTINCT *,
        load_order = first(load_order) OVER (one_key ORDER BY marked DESC, load_order) AS was_loaded,
        load_order = first(load_order) OVER (one_key ORDER BY load_order DESC) AS is_latest
    FROM keyed WINDOW one_key AS (PARTITION BY accession_number, infotable_sk)
)
SELECT * EXCLUDE (marked, was_loaded, is_latest, window_start, window_end, second_key, load_order)
FROM (
    SELECT 'insert' AS change, * FROM placed WHERE if(was_loaded, NOT marked, is_latest)
    UNION ALL
    SELECT 'delete', * FROM placed WHERE was_loaded AND NOT is_latest
)
