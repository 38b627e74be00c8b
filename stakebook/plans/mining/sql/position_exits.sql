SELECT p.cik, p.period, p.cusip, later.cik IS NULL AS exited
FROM stock_positions p
JOIN consecutive_reports r ON r.cik = p.cik AND r.previous_period = p.period
LEFT JOIN stock_positions later ON later.cik = p.cik AND later.cusip = p.cusip AND later.period = r.period
