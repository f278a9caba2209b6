SELECT bond_code, bond_name, issuer, issue_date, rating, count(*) AS n_copies
FROM bond_issues GROUP BY ALL
