WITH listed AS (
    SELECT *, nullif(regexp_replace(upper(name), '[^\pL\p{Nd}]', '', 'g'), '') AS name_key
    FROM (
        SELECT 'othermanager' AS table_name, * FROM loaded_othermanager
        UNION ALL SELECT 'othermanager2', * FROM loaded_othermanager2
    )
), matches AS (
    SELECT l.*, 1 AS step, l.cik AS candidate FROM listed l WHERE cik IS NOT NULL
    UNION ALL SELECT l.*, 2, f.cik FROM listed l JOIN filer_keys f USING (form13ffilenumber)
    UNION ALL SELECT l.*, 3, f.cik FROM listed l JOIN filer_keys f USING (name_key)
    UNION ALL SELECT l.*, 4, f.cik FROM listed l JOIN filer_keys f ON abs(length(l.name_key) - length(f.name_key)) <= 1
        -- The built-in edit distance counts bytes, so the one differing character is looked for directly.
        WHERE l.cik IS NULL AND list_bool_or([
            l.name_key[:i - 1] = f.name_key[:i - 1]
                AND (l.name_key[i + 1:] IN (f.name_key[i:], f.name_key[i + 1:]) OR l.name_key[i:] = f.name_key[i + 1:])
            FOR i IN range(1, length(l.name_key) + 2)
        ])
    UNION ALL SELECT *, 5, NULL FROM listed
)
SELECT table_name, accession_number, second_key, ['cik', 'file_number', 'name', 'near_name', 'none'][step] AS method,
    count(DISTINCT candidate) AS candidates, if(candidates = 1, min(candidate), NULL) AS resolved_cik
FROM matches
GROUP BY table_name, accession_number, second_key, step
QUALIFY step = min(step) OVER (PARTITION BY table_name, accession_number, second_key)
