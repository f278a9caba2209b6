WITH firstlist AS (
  SELECT bond_code AS listed_code,
         CASE WHEN stock_code IS NULL THEN NULL WHEN starts_with(stock_code, '6') THEN 'sh' || stock_code
              ELSE 'sz' || stock_code END AS u_symbol, stock_name AS u_name
  FROM (SELECT *, row_number() OVER (PARTITION BY bond_code ORDER BY seq, stock_code, stock_name) AS rn
        FROM cb_listing) t WHERE rn = 1),
stocks AS (
  SELECT DISTINCT i.issuer, l.u_symbol AS symbol
  FROM (SELECT issuer, substr(CASE WHEN regexp_matches(regexp_replace(bond_code, '\.(SH|SZ|sh|sz)$', ''), '^[sS][hHzZ][0-9]+$') THEN lower(regexp_replace(bond_code, '\.(SH|SZ|sh|sz)$', '')) WHEN regexp_matches(regexp_replace(bond_code, '\.(SH|SZ|sh|sz)$', ''), '^[0-9]{6}$') AND starts_with(regexp_replace(bond_code, '\.(SH|SZ|sh|sz)$', ''), '11') THEN 'sh' || regexp_replace(bond_code, '\.(SH|SZ|sh|sz)$', '') WHEN regexp_matches(regexp_replace(bond_code, '\.(SH|SZ|sh|sz)$', ''), '^[0-9]{6}$') AND starts_with(regexp_replace(bond_code, '\.(SH|SZ|sh|sz)$', ''), '12') THEN 'sz' || regexp_replace(bond_code, '\.(SH|SZ|sh|sz)$', '') END, 3) AS bare FROM bond_issues) i JOIN firstlist l ON l.listed_code = i.bare
  WHERE l.u_symbol IS NOT NULL),
newest AS (
  SELECT issuer, bond_code AS latest_bond, rating FROM bond_issues
  QUALIFY row_number() OVER (PARTITION BY issuer ORDER BY issue_date DESC NULLS LAST, bond_code DESC,
                             bond_name DESC, rating DESC NULLS LAST) = 1),
sheets AS (
  SELECT symbol, report_date, item, value FROM fin_statements WHERE report_type = 'balance_sheet'
  QUALIFY rank() OVER (PARTITION BY symbol ORDER BY report_date DESC) = 1
      AND row_number() OVER (PARTITION BY symbol, report_date, item ORDER BY announce_date DESC,
                             CASE WHEN isnan(value) THEN NULL ELSE value END DESC NULLS LAST) = 1),
debt AS (
  SELECT symbol, report_date, max(CASE WHEN item = '资产总计' AND NOT isnan(value) THEN value END) AS assets,
         max(CASE WHEN item = '负债合计' AND NOT isnan(value) THEN value END) AS liabilities
  FROM sheets GROUP BY ALL)
SELECT n.issuer, s.symbol, (SELECT count(DISTINCT bond_code) FROM bond_issues b WHERE b.issuer = n.issuer) AS n_bonds,
       n.latest_bond, n.rating, d.report_date, d.assets AS total_assets, d.liabilities AS total_liabilities,
       d.liabilities / nullif(d.assets, 0) AS debt_ratio
FROM newest n LEFT JOIN stocks s ON s.issuer = n.issuer LEFT JOIN debt d ON d.symbol = s.symbol
