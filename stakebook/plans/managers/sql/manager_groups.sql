WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([s.cik, o.cik]) AS cik, unnest([o.cik, s.cik]) AS other
    FROM loaded_submission s
    JOIN (SELECT * FROM loaded_othermanager UNION ALL SELECT * FROM loaded_othermanager2) o USING (accession_number)
    WHERE s.cik IS NOT NULL AND o.cik IS NOT NULL
), reached (cik, other) AS (
    SELECT cik, cik FROM (SELECT cik FROM links UNION SELECT cik FROM loaded_submission WHERE cik IS NOT NULL)
    UNION
    SELECT r.cik, l.other FROM reached r JOIN links l ON l.cik = r.other
)
SELECT cik, min(other) AS group_cik, count(*) AS group_size,
    EXISTS (SELECT 1 FROM loaded_submission s WHERE s.cik = reached.cik) AS is_filer
FROM reached
GROUP BY cik
