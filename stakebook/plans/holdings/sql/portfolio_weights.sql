SELECT accession_number, infotable_sk, cusip, value,
    (sum(value) OVER filing)::DECIMAL(38, 0) AS filing_value,
    value / nullif(sum(value) OVER filing, 0) AS weight,
    CASE WHEN value IS NOT NULL THEN rank() OVER (filing ORDER BY value DESC NULLS LAST) END AS value_rank
FROM loaded_infotable
WINDOW filing AS (PARTITION BY accession_number)
