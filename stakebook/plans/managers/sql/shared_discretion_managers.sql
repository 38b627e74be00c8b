WITH numbers AS (
    SELECT DISTINCT accession_number, infotable_sk,
        TRY_CAST(regexp_extract(piece, '^[\t-\r\x85\pZ]*([+-]?[0-9]+)[\t-\r\x85\pZ]*$', 1) AS BIGINT) AS sequencenumber
    FROM (SELECT *, unnest(string_split(othermanagers, ',')) AS piece FROM loaded_infotable)
)
SELECT numbers.*, line_no AS manager_line_no, cik AS manager_cik, name AS manager_name, line_no IS NOT NULL AS matched
FROM numbers
LEFT JOIN manager_lists USING (accession_number, sequencenumber)
WHERE sequencenumber IS NOT NULL
