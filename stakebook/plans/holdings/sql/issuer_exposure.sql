SELECT if(grouping(p.issuer) = 1, 'period', 'issuer') AS level, period, coalesce(p.issuer, '') AS issuer,
    coalesce(sum(value_usd) FILTER (putcall = '' AND sshprnamttype = 'SH'), 0) AS share_usd,
    coalesce(sum(value_usd) FILTER (putcall = '' AND sshprnamttype = 'PRN'), 0) AS principal_usd,
    coalesce(sum(value_usd) FILTER (putcall = 'CALL'), 0) AS call_usd,
    coalesce(sum(value_usd) FILTER (putcall = 'PUT'), 0) AS put_usd,
    sum(value_usd) - share_usd - principal_usd - call_usd - put_usd AS other_usd,
    sum(value_usd) AS total_usd,
    count(DISTINCT cik) AS managers,
    count(DISTINCT cusip) AS securities
FROM (SELECT *, cusip[1:6] AS issuer FROM effective_positions) p
GROUP BY period, ROLLUP (p.issuer)
