WITH files AS (SELECT table_name, zip_name, count(*) AS n FROM all_typed_rows GROUP BY ALL)
SELECT level, name, count(*) AS files, sum(n)::BIGINT AS n_rows, max(n) AS largest_file_rows
FROM (SELECT unnest(['table', 'archive', 'total']) AS level, unnest([table_name, zip_name, '']) AS name, n FROM files)
GROUP BY ALL
