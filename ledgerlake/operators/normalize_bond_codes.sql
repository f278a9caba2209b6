SELECT request_id, bond_code, CASE WHEN regexp_matches(regexp_replace(bond_code, '\.(IB|SH|SZ|ib|sh|sz)$', ''), '^[0-9]+$') THEN regexp_replace(bond_code, '\.(IB|SH|SZ|ib|sh|sz)$', '') WHEN regexp_matches(regexp_replace(bond_code, '\.(IB|SH|SZ|ib|sh|sz)$', ''), '^([sS][hHzZ]|[bB][jJ])[0-9]+$') THEN lower(regexp_replace(bond_code, '\.(IB|SH|SZ|ib|sh|sz)$', '')) END AS code,
       CASE WHEN regexp_matches(regexp_replace(bond_code, '\.(IB|SH|SZ|ib|sh|sz)$', ''), '^[0-9]+$') THEN regexp_replace(bond_code, '\.(IB|SH|SZ|ib|sh|sz)$', '') WHEN regexp_matches(regexp_replace(bond_code, '\.(IB|SH|SZ|ib|sh|sz)$', ''), '^([sS][hHzZ]|[bB][jJ])[0-9]+$') THEN lower(regexp_replace(bond_code, '\.(IB|SH|SZ|ib|sh|sz)$', '')) END IS NOT NULL AS valid FROM requests WHERE bond_code IS NOT NULL
