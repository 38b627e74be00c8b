WITH prices AS (
    SELECT accession_number, period, upper(cusip) AS cusip, sum(dollars) / sum(sshprnamt) AS price
    FROM filed_holdings
    WHERE period IS NOT NULL AND cusip IS NOT NULL AND upper(sshprnamttype) = 'SH' AND putcall IS NULL
        AND sshprnamt > 0 AND dollars > 0
    GROUP BY 1, 2, 3
), quotients AS (
    SELECT *, price / median(price) OVER stock AS quotient
    FROM prices
    WINDOW stock AS (PARTITION BY cusip, period)
    QUALIFY count(*) OVER stock >= 3
)
SELECT accession_number, period, count(*) AS compared, median(quotient) AS price_ratio,
    CASE WHEN price_ratio >= 100 THEN 'too_high' WHEN price_ratio <= 0.01 THEN 'too_low' ELSE 'ok' END AS verdict
FROM quotients
GROUP BY accession_number, period
