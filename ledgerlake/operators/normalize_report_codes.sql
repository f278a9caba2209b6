SELECT request_id, stock_code, CASE WHEN regexp_matches(lower(stock_code), '^s[hz][0-9]+$') THEN lower(stock_code) WHEN regexp_matches(lower(stock_code), '^[0-9]{6}$') AND starts_with(lower(stock_code), '6') THEN 'sh' || lower(stock_code) WHEN regexp_matches(lower(stock_code), '^[0-9]{6}$') THEN 'sz' || lower(stock_code) END AS symbol,
       CASE WHEN regexp_matches(lower(stock_code), '^s[hz][0-9]+$') THEN lower(stock_code) WHEN regexp_matches(lower(stock_code), '^[0-9]{6}$') AND starts_with(lower(stock_code), '6') THEN 'sh' || lower(stock_code) WHEN regexp_matches(lower(stock_code), '^[0-9]{6}$') THEN 'sz' || lower(stock_code) END IS NOT NULL AS valid FROM requests WHERE stock_code IS NOT NULL
