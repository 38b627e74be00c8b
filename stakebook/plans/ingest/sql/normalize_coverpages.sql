SELECT zip_name, line_no, * EXCLUDE (zip_name, line_no, window_start, window_end, second_key, load_order)
FROM typed_coverpage
