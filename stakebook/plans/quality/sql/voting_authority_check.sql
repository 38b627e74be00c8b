SELECT * FROM voting_holdings WHERE 100 * abs(difference) > abs(sshprnamt::HUGEINT)
