SELECT h.* EXCLUDE (period, dollars, zip_name, line_no, window_start, window_end, second_key, load_order),
    c.* EXCLUDE (accession_number, zip_name, line_no, window_start, window_end, second_key, load_order),
    p.other_included_managers, p.table_entry_total, p.table_value_total, p.isconfidentialomitted,
    h.dollars::DECIMAL(38, 0) AS value_usd
FROM filed_holdings h
LEFT JOIN loaded_coverpage c USING (accession_number)
LEFT JOIN loaded_summarypage p USING (accession_number)
