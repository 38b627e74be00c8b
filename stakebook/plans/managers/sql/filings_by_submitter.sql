SELECT coalesce(parts[1], 'malformed') AS submitter,
    coalesce(parts[2]::INT + if(parts[2]::INT >= 69, 1900, 2000), 0) AS accession_year,
    count(*) AS filings, count(DISTINCT cik) AS managers, count(*) FILTER (cik = parts[1]) AS own_filings,
    min(parts[3]::BIGINT) AS first_sequence, max(parts[3]::BIGINT) AS last_sequence
FROM (
    SELECT cik, if(regexp_full_match(accession_number, '\d{10}-\d\d-\d{6}'), string_split(accession_number, '-'), NULL) AS parts
    FROM loaded_submission
)
GROUP BY 1, 2
