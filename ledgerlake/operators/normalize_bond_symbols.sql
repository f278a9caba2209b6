SELECT request_id, symbol, CASE WHEN regexp_matches(symbol, '^[sS][hHzZ][0-9]+$') THEN lower(symbol) END AS clean,
       CASE WHEN regexp_matches(symbol, '^[sS][hHzZ][0-9]+$') THEN lower(symbol) END IS NOT NULL AS valid FROM requests WHERE symbol IS NOT NULL
