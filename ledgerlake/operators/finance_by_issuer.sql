WITH st AS (
  SELECT symbol, report_type, report_date, item, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, announce_date FROM fin_statements),
stmts AS (
  SELECT symbol, report_type, report_date, item, value, announce_date, n_versions
  FROM (SELECT *, count(*) OVER (PARTITION BY symbol, report_type, report_date, item) AS n_versions,
               row_number() OVER (PARTITION BY symbol, report_type, report_date, item
                                  ORDER BY announce_date DESC, value DESC NULLS LAST) AS rn
        FROM st) t WHERE rn = 1),
firstlist AS (
  SELECT bond_code AS listed_code,
         CASE WHEN stock_code IS NULL THEN NULL WHEN starts_with(stock_code, '6') THEN 'sh' || stock_code
              ELSE 'sz' || stock_code END AS u_symbol, stock_name AS u_name
  FROM (SELECT *, row_number() OVER (PARTITION BY bond_code ORDER BY seq, stock_code, stock_name) AS rn
        FROM cb_listing) t WHERE rn = 1),
ireq AS (
  SELECT request_id, issuer AS name FROM requests
  WHERE tool = 'bond_issue' AND issuer IS NOT NULL AND issuer <> '' AND bond_code IS NULL),
latest AS (
  SELECT request_id, bond_code, bond_name, issuer, issue_date, rating
  FROM (SELECT r.request_id, b.*, row_number() OVER (PARTITION BY r.request_id
          ORDER BY b.issue_date DESC NULLS LAST, b.bond_code DESC, b.bond_name DESC,
                   b.rating DESC NULLS LAST, b.issuer DESC) AS rn
        FROM ireq r JOIN bond_issues b ON contains(b.issuer, r.name)) t
  WHERE rn = 1),
resolved AS (
  SELECT l.request_id, true AS by_bond, f.u_symbol AS symbol, f.u_name AS stock_name,
         l.bond_code AS code_text, 'balance_sheet' AS report_type
  FROM latest l LEFT JOIN firstlist f ON f.listed_code = substr(CASE WHEN regexp_matches(regexp_replace(l.bond_code, '\.(SH|SZ|sh|sz)$', ''), '^[sS][hHzZ][0-9]+$') THEN lower(regexp_replace(l.bond_code, '\.(SH|SZ|sh|sz)$', '')) WHEN regexp_matches(regexp_replace(l.bond_code, '\.(SH|SZ|sh|sz)$', ''), '^[0-9]{6}$') AND starts_with(regexp_replace(l.bond_code, '\.(SH|SZ|sh|sz)$', ''), '11') THEN 'sh' || regexp_replace(l.bond_code, '\.(SH|SZ|sh|sz)$', '') WHEN regexp_matches(regexp_replace(l.bond_code, '\.(SH|SZ|sh|sz)$', ''), '^[0-9]{6}$') AND starts_with(regexp_replace(l.bond_code, '\.(SH|SZ|sh|sz)$', ''), '12') THEN 'sz' || regexp_replace(l.bond_code, '\.(SH|SZ|sh|sz)$', '') END, 3)),
fin AS (
  SELECT r.request_id, 'ok' AS status, CAST(NULL AS VARCHAR) AS notice_subject, r.symbol,
         s.report_date, s.item, s.value
  FROM resolved r JOIN stmts s ON s.symbol = r.symbol AND s.report_type = r.report_type
  UNION ALL
  SELECT r.request_id, 'not_listed', CASE WHEN r.symbol IS NULL THEN r.code_text ELSE r.stock_name END,
         CAST(NULL AS VARCHAR), CAST(NULL AS DATE), CAST(NULL AS VARCHAR), CAST(NULL AS DOUBLE)
  FROM resolved r
  WHERE r.by_bond AND NOT EXISTS (SELECT 1 FROM stmts s WHERE s.symbol = r.symbol
                                  AND s.report_type = r.report_type))
SELECT fin.request_id, l.bond_code, fin.status, fin.notice_subject, fin.symbol, fin.report_date, fin.item, fin.value
FROM fin JOIN latest l ON l.request_id = fin.request_id
