WITH ireq AS (
  SELECT request_id, issuer AS name FROM requests
  WHERE tool = 'bond_issue' AND issuer IS NOT NULL AND issuer <> '' AND bond_code IS NULL),
latest AS (
  SELECT request_id, bond_code, bond_name, issuer, issue_date, rating
  FROM (SELECT r.request_id, b.*, row_number() OVER (PARTITION BY r.request_id
          ORDER BY b.issue_date DESC NULLS LAST, b.bond_code DESC, b.bond_name DESC,
                   b.rating DESC NULLS LAST, b.issuer DESC) AS rn
        FROM ireq r JOIN bond_issues b ON contains(b.issuer, r.name)) t
  WHERE rn = 1)
SELECT * FROM latest
