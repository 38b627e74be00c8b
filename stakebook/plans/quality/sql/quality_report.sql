WITH names AS (
    SELECT unnest(['submission', 'coverpage', 'signature', 'summarypage', 'othermanager', 'othermanager2', 'infotable']) AS table_name
), sizes AS (
    SELECT table_name,
        (SELECT count(DISTINCT load_order) FROM all_typed_rows r WHERE r.table_name = names.table_name) AS raw_rows,
        (SELECT count(*) FROM all_loaded_rows r WHERE r.table_name = names.table_name) AS kept_rows
    FROM names
), checked (table_name, rule, n_checked) AS (
    SELECT table_name, unnest(['unparseable', 'required', 'too_long', 'duplicate_key']), raw_rows FROM sizes
    UNION ALL SELECT table_name, 'orphan', kept_rows FROM sizes WHERE table_name <> 'submission'
    UNION ALL SELECT table_name, 'enumeration', kept_rows FROM sizes
        WHERE table_name IN ('submission', 'coverpage', 'summarypage', 'infotable')
    UNION ALL SELECT table_name, unnest(['summary_totals', 'other_managers']), kept_rows FROM sizes
        WHERE table_name = 'summarypage'
    UNION ALL SELECT 'infotable', 'voting_authority', count(*) FROM voting_holdings
), failing_lines (table_name, rule, zip_name, line_no) AS (
    SELECT table_name, 'unparseable', zip_name, line_no FROM all_fields WHERE cleaned IS NOT NULL AND is_null
    UNION SELECT table_name, rule, zip_name, line_no FROM constraint_violations
    UNION SELECT table_name, 'enumeration', zip_name, line_no FROM unlisted_codes
    UNION SELECT table_name, 'duplicate_key', zip_name, line_no
        FROM all_typed_rows ANTI JOIN all_loaded_rows USING (table_name, zip_name, line_no)
        WHERE accession_number IS NOT NULL AND second_key IS NOT NULL
), failing (table_name, rule, n_bad) AS (
    SELECT table_name, rule, count(*) FROM failing_lines GROUP BY ALL
    UNION ALL SELECT table_name, 'orphan', sum(n_rows) FROM orphan_rows GROUP BY ALL
    UNION ALL SELECT 'summarypage', 'summary_totals', count(*) FROM reconcile_summary_totals WHERE status = 'mismatch'
    UNION ALL SELECT 'summarypage', 'other_managers', count(*) FROM reconcile_other_managers WHERE status = 'mismatch'
    UNION ALL SELECT 'infotable', 'voting_authority', count(*) FROM voting_authority_check
)
SELECT table_name, rule, n_checked, coalesce(failing.n_bad, 0)::BIGINT AS n_bad, coalesce(failing.n_bad, 0) = 0 AS passed
FROM checked
LEFT JOIN failing USING (table_name, rule)
