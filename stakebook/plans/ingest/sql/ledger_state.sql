SELECT zip_name, max(imported_at) AS imported_at, count(DISTINCT imported_at) AS imports,
    row_number() OVER (ORDER BY max(imported_at) DESC, zip_name) AS position
FROM import_marks
GROUP BY zip_name
