WITH filings AS (
    SELECT *,
        submissiontype IN ('13F-HR', '13F-HR/A') AS is_report,
        accession_number IN (SELECT accession_number FROM loaded_coverpage) AS has_cover,
        accession_number IN (SELECT accession_number FROM loaded_signature) AS has_signature,
        accession_number IN (SELECT accession_number FROM loaded_summarypage) AS has_summary,
        accession_number IN (SELECT accession_number FROM loaded_infotable) AS has_holdings
    FROM loaded_submission LEFT JOIN loaded_coverpage USING (accession_number)
)
SELECT accession_number,
    unnest(list_distinct([
        if(NOT has_cover, 'no_coverpage', NULL),
        if(NOT has_signature, 'no_signature', NULL),
        if(is_report AND NOT has_summary, 'no_summarypage', NULL),
        if(is_report AND NOT has_holdings, 'no_holdings', NULL),
        if(submissiontype IN ('13F-NT', '13F-NT/A') AND has_holdings, 'notice_with_holdings', NULL),
        if(periodofreport <> reportcalendarorquarter, 'period_mismatch', NULL),
        if(has_cover AND ends_with(submissiontype, '/A') <> coalesce(isamendment = 'Y', false), 'amendment_flag_mismatch', NULL)
    ])) AS problem,
    cik
FROM filings
