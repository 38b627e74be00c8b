SELECT table_name, zip_name, column_name, count(*) AS n_filled,
    count(*) FILTER (is_null) AS n_unparseable, min(cleaned) FILTER (is_null) AS example
FROM all_fields
WHERE cleaned IS NOT NULL
GROUP BY ALL
HAVING n_unparseable > 0
