SELECT cik, nameofissuer, cusip,
    sum(sshprnamt)::DECIMAL(38, 0) AS shares,
    sum(value)::DECIMAL(38, 0) AS value,
    sum(dollars)::DECIMAL(38, 0) AS value_usd
FROM filed_holdings
WHERE cik IS NOT NULL AND periodofreport >= DATE '2023-01-01'
GROUP BY ALL
