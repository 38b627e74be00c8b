SELECT cik, period, cusip, shares, value_usd
FROM effective_positions
WHERE sshprnamttype = 'SH' AND putcall = '' AND shares > 0
