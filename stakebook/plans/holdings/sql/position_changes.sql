WITH later AS (
    SELECT p.* FROM effective_positions p JOIN consecutive_reports USING (cik, period)
), earlier AS (
    SELECT p.* REPLACE (r.period AS period)
    FROM effective_positions p JOIN consecutive_reports r ON r.cik = p.cik AND r.previous_period = p.period
)
SELECT cik, period, cusip, sshprnamttype, putcall,
    coalesce(earlier.shares, 0) AS previous_shares,
    coalesce(later.shares, 0) AS shares,
    coalesce(later.shares, 0) - coalesce(earlier.shares, 0) AS share_change,
    coalesce(earlier.value_usd, 0) AS previous_value_usd,
    coalesce(later.value_usd, 0) AS value_usd,
    CASE
        WHEN earlier.shares IS NULL THEN 'new'
        WHEN later.shares IS NULL THEN 'closed'
        WHEN share_change > 0 THEN 'increased'
        WHEN share_change < 0 THEN 'decreased'
        ELSE 'unchanged'
    END AS change
FROM later
FULL JOIN earlier USING (cik, period, cusip, sshprnamttype, putcall)
