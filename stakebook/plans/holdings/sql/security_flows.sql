WITH held AS (
    SELECT cusip, period, count(*) AS holders, sum(shares) AS total_shares, sum(value_usd) AS total_value_usd
    FROM stock_positions
    GROUP BY ALL
), flows AS (
    SELECT cusip, period,
        count(*) FILTER (was = 0) AS entered,
        count(*) FILTER (now = 0) AS exited,
        count(*) FILTER (was > 0 AND now > was) AS increased,
        count(*) FILTER (now > 0 AND now < was) AS decreased,
        sum(now - was) AS net_shares
    FROM (SELECT *, greatest(previous_shares, 0) AS was, greatest(shares, 0) AS now FROM position_changes)
    WHERE sshprnamttype = 'SH' AND putcall = '' AND was + now > 0
    GROUP BY ALL
)
SELECT cusip, period, coalesce(COLUMNS(* EXCLUDE (cusip, period)), 0)
FROM held
FULL JOIN flows USING (cusip, period)
