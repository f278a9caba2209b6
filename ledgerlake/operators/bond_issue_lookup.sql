WITH ireq AS (
  SELECT request_id, issuer AS name FROM requests
  WHERE tool = 'bond_issue' AND issuer IS NOT NULL AND issuer <> '' AND bond_code IS NULL),
latest AS (
  SELECT request_id, bond_code, bond_name, issuer, issue_date, rating
  FROM (SELECT r.request_id, b.*, row_number() OVER (PARTITION BY r.request_id
          ORDER BY b.issue_date DESC NULLS LAST, b.bond_code DESC, b.bond_name DESC,
                   b.rating DESC NULLS LAST, b.issuer DESC) AS rn
        FROM ireq r JOIN bond_issues b ON contains(b.issuer, r.name)) t
  WHERE rn = 1),
creq AS (
  SELECT request_id, CASE WHEN regexp_matches(regexp_replace(bond_code, '\.(IB|SH|SZ|ib|sh|sz)$', ''), '^[0-9]+$') THEN regexp_replace(bond_code, '\.(IB|SH|SZ|ib|sh|sz)$', '') WHEN regexp_matches(regexp_replace(bond_code, '\.(IB|SH|SZ|ib|sh|sz)$', ''), '^([sS][hHzZ]|[bB][jJ])[0-9]+$') THEN lower(regexp_replace(bond_code, '\.(IB|SH|SZ|ib|sh|sz)$', '')) END AS code FROM requests
  WHERE tool = 'bond_issue' AND bond_code IS NOT NULL AND issuer IS NULL),
rows AS (
  SELECT r.request_id, b.bond_code, b.bond_name, b.issuer, b.issue_date, b.rating
  FROM creq r JOIN bond_issues b ON b.bond_code = r.code
  UNION ALL SELECT * FROM latest),
chk AS (
  SELECT request_id,
         (bond_code IS NOT NULL AND issuer IS NULL AND CASE WHEN regexp_matches(regexp_replace(bond_code, '\.(IB|SH|SZ|ib|sh|sz)$', ''), '^[0-9]+$') THEN regexp_replace(bond_code, '\.(IB|SH|SZ|ib|sh|sz)$', '') WHEN regexp_matches(regexp_replace(bond_code, '\.(IB|SH|SZ|ib|sh|sz)$', ''), '^([sS][hHzZ]|[bB][jJ])[0-9]+$') THEN lower(regexp_replace(bond_code, '\.(IB|SH|SZ|ib|sh|sz)$', '')) END IS NOT NULL)
         OR (issuer IS NOT NULL AND issuer <> '' AND bond_code IS NULL) AS valid
  FROM requests WHERE tool = 'bond_issue')
SELECT request_id, 'ok' AS status, bond_code, bond_name, issuer, issue_date, rating FROM rows
UNION ALL
SELECT c.request_id, CASE WHEN c.valid THEN 'no_data' ELSE 'invalid' END, NULL, NULL, NULL, NULL, NULL
FROM chk c WHERE c.request_id NOT IN (SELECT request_id FROM rows)
