SELECT table_name, column_name, value, count(*) AS n_rows, count(DISTINCT accession_number) AS n_filings,
    bool_and(strlen(value) = length(value) AND list_contains(allowed, upper(value))) AS case_only
FROM unlisted_codes
GROUP BY ALL
