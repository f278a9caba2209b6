SELECT request_id, bond_code, CASE WHEN regexp_matches(regexp_replace(bond_code, '\.(SH|SZ|sh|sz)$', ''), '^[sS][hHzZ][0-9]+$') THEN lower(regexp_replace(bond_code, '\.(SH|SZ|sh|sz)$', '')) WHEN regexp_matches(regexp_replace(bond_code, '\.(SH|SZ|sh|sz)$', ''), '^[0-9]{6}$') AND starts_with(regexp_replace(bond_code, '\.(SH|SZ|sh|sz)$', ''), '11') THEN 'sh' || regexp_replace(bond_code, '\.(SH|SZ|sh|sz)$', '') WHEN regexp_matches(regexp_replace(bond_code, '\.(SH|SZ|sh|sz)$', ''), '^[0-9]{6}$') AND starts_with(regexp_replace(bond_code, '\.(SH|SZ|sh|sz)$', ''), '12') THEN 'sz' || regexp_replace(bond_code, '\.(SH|SZ|sh|sz)$', '') END AS symbol,
       CASE WHEN regexp_matches(regexp_replace(bond_code, '\.(SH|SZ|sh|sz)$', ''), '^[sS][hHzZ][0-9]+$') THEN NULL WHEN regexp_matches(regexp_replace(bond_code, '\.(SH|SZ|sh|sz)$', ''), '^[0-9]{6}$') AND (starts_with(regexp_replace(bond_code, '\.(SH|SZ|sh|sz)$', ''), '11') OR starts_with(regexp_replace(bond_code, '\.(SH|SZ|sh|sz)$', ''), '12')) THEN NULL WHEN regexp_matches(regexp_replace(bond_code, '\.(SH|SZ|sh|sz)$', ''), '^[0-9]{6}$') THEN 'unrecognized_prefix' ELSE 'invalid_code' END AS error FROM requests WHERE bond_code IS NOT NULL
