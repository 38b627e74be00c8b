WITH submissions AS (
    SELECT DISTINCT ON (accession_number) *, last_day(date_trunc('quarter', periodofreport) + INTERVAL 2 MONTH) AS period
    FROM typed_submission SEMI JOIN import_marks USING (zip_name)
    ORDER BY load_order
), covers AS (
    SELECT DISTINCT ON (accession_number) * FROM typed_coverpage SEMI JOIN import_marks USING (zip_name) ORDER BY load_order
), holdings AS (
    SELECT DISTINCT ON (accession_number, infotable_sk) *
    FROM typed_infotable SEMI JOIN import_marks USING (zip_name)
    WHERE infotable_sk IS NOT NULL
    ORDER BY load_order
), effective AS (
    SELECT accession_number, cik, period, filing_date
    FROM submissions LEFT JOIN covers USING (accession_number)
    WHERE submissiontype IN ('13F-HR', '13F-HR/A')
        AND accession_number IS NOT NULL AND cik IS NOT NULL AND filing_date IS NOT NULL AND period IS NOT NULL
    QUALIFY 0 = count(*) FILTER (amendmenttype IS DISTINCT FROM 'NEW HOLDINGS') OVER (
        PARTITION BY cik, period ORDER BY filing_date, coalesce(amendmentno, 0), accession_number
        ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
    )
), stored AS (
    SELECT cik, period, upper(cusip) AS cusip,
        upper(coalesce(sshprnamttype, '')) AS sshprnamttype, upper(coalesce(putcall, '')) AS putcall,
        coalesce(sum(sshprnamt), 0)::DECIMAL(38, 0) AS shares,
        coalesce(sum(value::HUGEINT * if(filing_date < DATE '2023-01-03', 1000, 1)), 0)::DECIMAL(38, 0) AS value_usd
    FROM holdings JOIN effective USING (accession_number)
    WHERE cusip IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5
)
SELECT cik, period, cusip, sshprnamttype, putcall,
    CASE WHEN s.shares IS NULL THEN 'insert' WHEN p.shares IS NULL THEN 'delete' ELSE 'update' END AS change,
    s.shares AS old_shares, p.shares AS new_shares, s.value_usd AS old_value_usd, p.value_usd AS new_value_usd
FROM stored s
FULL JOIN effective_positions p USING (cik, period, cusip, sshprnamttype, putcall)
WHERE s.shares IS DISTINCT FROM p.shares OR s.value_usd IS DISTINCT FROM p.value_usd
