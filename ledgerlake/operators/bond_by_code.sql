WITH req AS (
  SELECT request_id, CASE WHEN regexp_matches(regexp_replace(bond_code, '\.(IB|SH|SZ|ib|sh|sz)$', ''), '^[0-9]+$') THEN regexp_replace(bond_code, '\.(IB|SH|SZ|ib|sh|sz)$', '') WHEN regexp_matches(regexp_replace(bond_code, '\.(IB|SH|SZ|ib|sh|sz)$', ''), '^([sS][hHzZ]|[bB][jJ])[0-9]+$') THEN lower(regexp_replace(bond_code, '\.(IB|SH|SZ|ib|sh|sz)$', '')) END AS code FROM requests
  WHERE tool = 'bond_issue' AND bond_code IS NOT NULL AND issuer IS NULL)
SELECT r.request_id, b.bond_code, b.bond_name, b.issuer, b.issue_date, b.rating
FROM req r JOIN bond_issues b ON b.bond_code = r.code
