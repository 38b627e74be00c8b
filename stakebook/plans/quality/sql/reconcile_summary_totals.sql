SELECT accession_number,
    table_entry_total AS declared_entries,
    count(infotable_sk) AS actual_entries,
    actual_entries::DECIMAL(38, 0) - declared_entries AS entry_difference,
    table_value_total AS declared_value,
    coalesce(sum(value), 0)::DECIMAL(38, 0) AS actual_value,
    actual_value - declared_value AS value_difference,
    count(infotable_sk) - count(value) AS null_values,
    CASE
        WHEN entry_difference <> 0 OR value_difference <> 0 THEN 'mismatch'
        WHEN entry_difference IS NULL OR value_difference IS NULL THEN 'undeclared'
        ELSE 'ok'
    END AS status
FROM loaded_summarypage
LEFT JOIN loaded_infotable USING (accession_number)
GROUP BY accession_number, table_entry_total, table_value_total
