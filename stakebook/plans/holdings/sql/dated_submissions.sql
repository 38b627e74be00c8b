SELECT *, last_day(date_trunc('quarter', periodofreport) + INTERVAL 2 MONTH) AS period
FROM loaded_submission
