WITH lists (column_name, allowed) AS (
    VALUES
        ('submissiontype', ['13F-HR', '13F-HR/A', '13F-NT', '13F-NT/A']),
        ('reporttype', ['13F HOLDINGS REPORT', '13F NOTICE', '13F COMBINATION REPORT']),
        ('amendmenttype', ['RESTATEMENT', 'NEW HOLDINGS']),
        ('sshprnamttype', ['SH', 'PRN']),
        ('putcall', ['PUT', 'CALL']),
        ('investmentdiscretion', ['SOLE', 'SHARED', 'NONE']),
        ('isamendment', ['Y', 'N']),
        ('confdeniedexpired', ['Y', 'N']),
        ('provideinfoforinstruction5', ['Y', 'N']),
        ('isconfidentialomitted', ['Y', 'N'])
)
SELECT DISTINCT table_name, zip_name, line_no, accession_number, column_name, cleaned AS value, allowed
FROM all_fields
JOIN lists USING (column_name)
JOIN all_loaded_rows USING (table_name, zip_name, line_no)
WHERE NOT list_contains(allowed, cleaned)
