WITH firstlist AS (
  SELECT bond_code AS listed_code,
         CASE WHEN stock_code IS NULL THEN NULL WHEN starts_with(stock_code, '6') THEN 'sh' || stock_code
              ELSE 'sz' || stock_code END AS u_symbol, stock_name AS u_name
  FROM (SELECT *, row_number() OVER (PARTITION BY bond_code ORDER BY seq, stock_code, stock_name) AS rn
        FROM cb_listing) t WHERE rn = 1),
req AS (SELECT request_id, bond_code, substr(CASE WHEN regexp_matches(regexp_replace(bond_code, '\.(SH|SZ|sh|sz)$', ''), '^[sS][hHzZ][0-9]+$') THEN lower(regexp_replace(bond_code, '\.(SH|SZ|sh|sz)$', '')) WHEN regexp_matches(regexp_replace(bond_code, '\.(SH|SZ|sh|sz)$', ''), '^[0-9]{6}$') AND starts_with(regexp_replace(bond_code, '\.(SH|SZ|sh|sz)$', ''), '11') THEN 'sh' || regexp_replace(bond_code, '\.(SH|SZ|sh|sz)$', '') WHEN regexp_matches(regexp_replace(bond_code, '\.(SH|SZ|sh|sz)$', ''), '^[0-9]{6}$') AND starts_with(regexp_replace(bond_code, '\.(SH|SZ|sh|sz)$', ''), '12') THEN 'sz' || regexp_replace(bond_code, '\.(SH|SZ|sh|sz)$', '') END, 3) AS bare FROM requests WHERE bond_code IS NOT NULL)
SELECT r.request_id, r.bond_code, f.u_symbol AS symbol, f.u_name AS stock_name
FROM req r LEFT JOIN firstlist f ON f.listed_code = r.bare
