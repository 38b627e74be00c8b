WITH unpacked AS (
    SELECT zip_name, list_sort(list(DISTINCT table_name)) AS tables, count(*) AS n FROM all_typed_rows GROUP BY ALL
), packed AS (
    SELECT regexp_replace(filename, '\.(zip|tar\.gz|tgz|tar)$', '') AS zip_name, count(*) AS n
    FROM archives
    WHERE zip_name <> filename
    GROUP BY ALL
)
SELECT zip_name, coalesce(tables, []) AS unpacked_tables, coalesce(unpacked.n, 0) AS unpacked_rows,
    coalesce(packed.n, 0) AS packed_files, imported_at,
    CASE WHEN imported_at IS NULL THEN 'pending' WHEN unpacked_rows + packed_files = 0 THEN 'files_gone' ELSE 'imported' END AS status
FROM unpacked
FULL JOIN packed USING (zip_name)
FULL JOIN ledger_state USING (zip_name)
