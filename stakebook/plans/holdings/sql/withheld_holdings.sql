WITH withheld AS (
    SELECT f.*
    FROM ordered_filings f
    JOIN loaded_summarypage USING (accession_number)
    WHERE isconfidentialomitted = 'Y'
    QUALIFY row_number() OVER (PARTITION BY cik, period ORDER BY position) = 1
), disclosing AS (
    SELECT f.*
    FROM ordered_filings f
    JOIN loaded_coverpage USING (accession_number)
    WHERE confdeniedexpired = 'Y' AND f.amendmenttype = 'NEW HOLDINGS'
)
SELECT w.cik, w.period, w.accession_number, w.filing_date AS withheld_on,
    count(DISTINCT d.accession_number) AS disclosures,
    min(d.filing_date) AS disclosed_on,
    min(d.filing_date) - w.filing_date AS days_withheld,
    count(h.accession_number) AS disclosed_holdings,
    coalesce(sum(h.dollars), 0)::DECIMAL(38, 0) AS disclosed_value_usd
FROM withheld w
LEFT JOIN disclosing d ON d.cik = w.cik AND d.period = w.period AND d.position > w.position
LEFT JOIN filed_holdings h ON h.accession_number = d.accession_number
GROUP BY w.cik, w.period, w.accession_number, w.filing_date
