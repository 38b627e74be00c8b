SELECT table_name, zip_name, line_no, column_name, 'too_long' AS rule, length(cleaned) AS actual_length, max_length
FROM all_fields
WHERE length(cleaned) > max_length
UNION
SELECT table_name, zip_name, line_no, column_name, 'required', NULL, NULL
FROM all_fields
WHERE required AND is_null
