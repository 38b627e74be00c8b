WITH findable AS (
    SELECT unnest(['cik', 'cusip']) AS lookup_by, unnest([f.cik, upper(h.cusip)]) AS lookup_value,
        accession_number, infotable_sk, f.cik, f.periodofreport, h.cusip, h.nameofissuer, h.sshprnamt, h.value,
        f.dollars::DECIMAL(38, 0) AS value_usd
    FROM loaded_infotable h
    LEFT JOIN filed_holdings f USING (accession_number, infotable_sk)
), asked AS (
    SELECT lookup_by, lookup_value, count(*) OVER (PARTITION BY lookup_by) AS n
    FROM findable
    WHERE lookup_value IS NOT NULL
    GROUP BY lookup_by, lookup_value
    QUALIFY row_number() OVER (PARTITION BY lookup_by ORDER BY count(*) DESC, lookup_value) IN (1, ceil(n / 2), n)
)
SELECT * FROM findable SEMI JOIN asked USING (lookup_by, lookup_value)
