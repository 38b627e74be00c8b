SELECT DISTINCT cik, form13ffilenumber,
    nullif(regexp_replace(upper(filingmanager_name), '[^\pL\p{Nd}]', '', 'g'), '') AS name_key
FROM filings_with_cover
WHERE cik IS NOT NULL
