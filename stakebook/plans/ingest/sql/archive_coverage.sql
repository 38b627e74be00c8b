SELECT zip_name, window_start, window_end,
    row_number() OVER (ORDER BY window_start NULLS LAST, zip_name) AS position,
    count(*) AS n_rows,
    count(*) FILTER (filing_date < window_start) AS filed_before,
    count(*) FILTER (filing_date BETWEEN window_start AND window_end) AS filed_within,
    count(*) FILTER (filing_date >= window_start AND filing_date > window_end) AS filed_after,
    count(*) FILTER (filing_date IS NULL OR window_start IS NULL) AS undecided
FROM typed_submission
GROUP BY zip_name, window_start, window_end
