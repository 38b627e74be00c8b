WITH days AS (
    SELECT cik, filing_date, upper(COLUMNS('^filingmanager_(name|street1|city|stateorcountry)$'))
    FROM filings_with_cover
    WHERE cik IS NOT NULL AND filing_date IS NOT NULL
    QUALIFY accession_number = max(accession_number) OVER (PARTITION BY cik, filing_date)
), starts AS (
    SELECT *, [filingmanager_name, filingmanager_street1, filingmanager_city, filingmanager_stateorcountry] AS profile
    FROM days
    QUALIFY profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY cik ORDER BY filing_date)
)
SELECT cik, row_number() OVER history AS version, COLUMNS('^filingmanager_'),
    filing_date AS valid_from, lead(filing_date) OVER history AS valid_to
FROM starts
WINDOW history AS (PARTITION BY cik ORDER BY filing_date)
