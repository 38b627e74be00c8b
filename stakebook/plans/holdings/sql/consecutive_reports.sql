SELECT DISTINCT later.cik, later.period, earlier.period AS previous_period
FROM effective_filings later
JOIN effective_filings earlier ON earlier.cik = later.cik AND date_diff('month', earlier.period, later.period) = 3
