SELECT zip_name, count(*) AS n_rows,
    count(*) FILTER (accession_number IS NULL OR infotable_sk IS NULL) AS null_keys,
    count(*) FILTER (value IS NULL) AS null_values,
    count(unparseable.table_name) AS unparseable_rows,
    count(*) FILTER (cusip IS NULL OR length(cusip) <> 9) AS bad_cusips,
    50 * null_values > n_rows AS alert
FROM typed_infotable
LEFT JOIN (
    SELECT DISTINCT table_name, zip_name, line_no FROM all_fields WHERE table_name = 'infotable' AND cleaned IS NOT NULL AND is_null
) unparseable USING (zip_name, line_no)
GROUP BY zip_name
