SELECT accession_number, upper(cusip) AS cusip,
    upper(coalesce(sshprnamttype, '')) AS sshprnamttype, upper(coalesce(putcall, '')) AS putcall,
    coalesce(sum(sshprnamt), 0)::DECIMAL(38, 0) AS shares,
    coalesce(sum(dollars), 0)::DECIMAL(38, 0) AS value_usd,
    count(*) AS holdings
FROM filed_holdings
WHERE cusip IS NOT NULL
GROUP BY 1, 2, 3, 4
