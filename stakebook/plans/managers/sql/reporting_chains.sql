WITH RECURSIVE reporters AS (
    SELECT DISTINCT period, cik FROM dated_submissions WHERE submissiontype IN ('13F-HR', '13F-HR/A')
), notices AS (
    SELECT * FROM dated_submissions ANTI JOIN reporters USING (period, cik)
    WHERE submissiontype IN ('13F-NT', '13F-NT/A') AND cik IS NOT NULL AND period IS NOT NULL
), pointers AS (
    SELECT DISTINCT period, n.cik, o.cik AS target
    FROM notices n JOIN loaded_othermanager o USING (accession_number)
    WHERE o.cik IS NOT NULL
), paths AS (
    SELECT *, [target] AS visited FROM pointers
    UNION ALL
    SELECT p.period, p.cik, step.target, list_append(visited, step.target)
    FROM paths p JOIN pointers step ON step.period = p.period AND step.cik = p.target
    WHERE NOT list_contains(visited, step.target)
), arrived AS (
    SELECT p.* FROM paths p JOIN reporters r ON r.period = p.period AND r.cik = p.target
)
SELECT period, cik, coalesce(target, '') AS reporter_cik, min(len(visited)) AS hops
FROM notices
LEFT JOIN arrived USING (period, cik)
GROUP BY ALL
