WITH restatements AS (
    SELECT * FROM ordered_filings WHERE amendmenttype = 'RESTATEMENT' AND position > 1
), replaced AS (
    SELECT r.accession_number, f.accession_number AS filing
    FROM restatements r
    JOIN ordered_filings f ON f.cik = r.cik AND f.period = r.period AND f.position < r.position
    QUALIFY f.position >= coalesce(max(f.position) FILTER (f.replaces) OVER (PARTITION BY r.accession_number), 0)
), earlier AS (
    SELECT r.accession_number, cusip, sshprnamttype, putcall, sum(shares) AS shares, sum(value_usd) AS value_usd
    FROM replaced r JOIN filing_positions p ON p.accession_number = r.filing
    GROUP BY ALL
), later AS (
    SELECT p.* FROM filing_positions p JOIN restatements USING (accession_number)
)
SELECT accession_number, cusip, sshprnamttype, putcall, cik, period,
    CASE WHEN earlier.shares IS NULL THEN 'added' WHEN later.shares IS NULL THEN 'removed' ELSE 'changed' END AS change,
    earlier.shares AS shares_before, later.shares AS shares_after,
    earlier.value_usd AS value_usd_before, later.value_usd AS value_usd_after
FROM earlier
FULL JOIN later USING (accession_number, cusip, sshprnamttype, putcall)
JOIN restatements USING (accession_number)
WHERE earlier.shares IS DISTINCT FROM later.shares OR earlier.value_usd IS DISTINCT FROM later.value_usd
