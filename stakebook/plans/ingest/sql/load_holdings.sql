SELECT * EXCLUDE (window_start, window_end, second_key, load_order)
FROM loaded_infotable
JOIN (
    SELECT accession_number, infotable_sk, count(*) AS copies FROM typed_infotable GROUP BY ALL
) USING (accession_number, infotable_sk)
