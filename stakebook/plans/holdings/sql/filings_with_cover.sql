SELECT s.* EXCLUDE (zip_name, line_no, window_start, window_end, second_key, load_order),
    c.* EXCLUDE (accession_number, zip_name, line_no, window_start, window_end, second_key, load_order)
FROM loaded_submission s
JOIN loaded_coverpage c USING (accession_number)
