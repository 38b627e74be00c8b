SELECT zip_name, line_no, concat_ws(chr(9), *COLUMNS(* EXCLUDE (zip_name, line_no))) AS staged_line
FROM (
    SELECT zip_name, line_no,
        coalesce(COLUMNS(* EXCLUDE (zip_name, line_no, window_start, window_end, second_key, load_order))::VARCHAR, '\N')
    FROM typed_infotable
)
