WITH held AS (
    SELECT period, cik, cusip, count(*) OVER (PARTITION BY period, cusip) AS holders,
        count(DISTINCT cik) OVER (PARTITION BY period) AS managers
    FROM stock_positions
)
SELECT period, row_number() OVER (PARTITION BY period ORDER BY count(*) DESC, a.cusip, b.cusip) AS pair_rank,
    a.cusip AS cusip_a, b.cusip AS cusip_b, count(*) AS common_holders, a.holders AS holders_a, b.holders AS holders_b,
    count(*) * a.managers / (a.holders * b.holders) AS lift
FROM held a
JOIN held b USING (period, cik)
WHERE a.cusip < b.cusip
GROUP BY period, a.cusip, b.cusip, a.holders, b.holders, a.managers
QUALIFY pair_rank <= 100
