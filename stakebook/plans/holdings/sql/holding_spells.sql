WITH spells AS (
    SELECT cik, cusip, min(period) AS first_period, max(period) AS last_period, count(*) AS quarters,
        max(shares) AS peak_shares, first(period ORDER BY shares DESC, period) AS peak_period
    FROM (
        SELECT *, year(period) * 4 + quarter(period) - row_number() OVER (PARTITION BY cik, cusip ORDER BY period) AS spell
        FROM stock_positions
    )
    GROUP BY cik, cusip, spell
)
SELECT *, EXISTS (SELECT 1 FROM consecutive_reports r WHERE r.cik = spells.cik AND r.previous_period = last_period) AS sold
FROM spells
