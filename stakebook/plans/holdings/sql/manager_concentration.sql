WITH portfolios AS (
    SELECT cik, period, count(*) AS positions, sum(value_usd) AS total_value_usd, list(cusip) AS cusips,
        list_sum(list(weight ORDER BY weight DESC)[1:10]) AS top10_weight, sum(weight * weight) AS hhi
    FROM (
        SELECT *, value_usd / sum(value_usd) OVER (PARTITION BY cik, period) AS weight
        FROM stock_positions
        WHERE value_usd > 0
    )
    GROUP BY ALL
)
SELECT later.* EXCLUDE (cusips),
    CASE WHEN earlier.cik IS NOT NULL THEN
        1 - len(list_intersect(later.cusips, earlier.cusips)) / len(list_distinct(later.cusips || earlier.cusips))
    END AS name_turnover
FROM portfolios later
LEFT JOIN portfolios earlier ON earlier.cik = later.cik AND date_diff('month', earlier.period, later.period) = 3
