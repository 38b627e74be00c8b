SELECT *, row_number() OVER (PARTITION BY cusip ORDER BY total_value DESC, nameofissuer NULLS LAST) AS position
FROM (
    SELECT upper(cusip) AS cusip, upper(nameofissuer) AS nameofissuer,
        sum(value)::DECIMAL(38, 0) AS total_value, count(*) AS holdings
    FROM loaded_infotable
    WHERE cusip IS NOT NULL AND value IS NOT NULL
    GROUP BY 1, 2
)
