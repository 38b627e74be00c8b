WITH held AS (
    SELECT period, cik, cusip, count(*) OVER (PARTITION BY period, cik) AS size FROM stock_positions QUALIFY size >= 10
)
SELECT period, a.cik AS cik_a, b.cik AS cik_b, a.size AS size_a, b.size AS size_b, count(*) AS common,
    common / (size_a + size_b - common) AS jaccard
FROM held a
JOIN held b USING (period, cusip)
WHERE a.cik < b.cik
GROUP BY period, a.cik, b.cik, a.size, b.size
HAVING 5 * common >= 4 * (size_a + size_b - common)
