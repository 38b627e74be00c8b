WITH prices AS (
    SELECT cusip, period, median(value_usd::DOUBLE / shares::DOUBLE) AS price
    FROM stock_positions
    WHERE value_usd > 0
    GROUP BY ALL
    HAVING count(*) >= 3
), reports AS (
    SELECT cik, p.period, count(*) AS positions, count(later.price) AS priced_positions,
        sum(shares::DOUBLE * own.price) FILTER (later.price IS NOT NULL) AS start_value_usd,
        sum(shares::DOUBLE * later.price) AS end_value_usd
    FROM stock_positions p
    LEFT JOIN prices own ON own.cusip = p.cusip AND own.period = p.period
    LEFT JOIN prices later ON later.cusip = own.cusip AND later.period = last_day(own.period + INTERVAL 3 MONTH)
    WHERE value_usd > 0
    GROUP BY ALL
    HAVING priced_positions > 0
)
SELECT *, end_value_usd / start_value_usd AS growth,
    sum(end_value_usd) OVER (PARTITION BY period) / sum(start_value_usd) OVER (PARTITION BY period) AS market_growth,
    product(end_value_usd / start_value_usd) OVER (PARTITION BY cik ORDER BY period) AS cumulative_growth
FROM reports
