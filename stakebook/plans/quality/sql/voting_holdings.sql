SELECT accession_number, infotable_sk, cusip, sshprnamt,
    coalesce(votingauth_sole, 0)::DECIMAL(38, 0) + coalesce(votingauth_shared, 0) + coalesce(votingauth_none, 0) AS voting_total,
    voting_total - sshprnamt AS difference
FROM loaded_infotable
WHERE upper(sshprnamttype) = 'SH' AND putcall IS NULL AND sshprnamt IS NOT NULL
