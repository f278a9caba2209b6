WITH s AS (
  SELECT CASE market WHEN 'a' THEN CASE WHEN left(regexp_replace(ticker, '\.([sS][hH]|[sS][zZ]|[bB][jJ])$', ''), 1) IN ('6', '5', '9') THEN 'sh' || regexp_replace(ticker, '\.([sS][hH]|[sS][zZ]|[bB][jJ])$', '') WHEN left(regexp_replace(ticker, '\.([sS][hH]|[sS][zZ]|[bB][jJ])$', ''), 1) IN ('0', '1', '2', '3') THEN 'sz' || regexp_replace(ticker, '\.([sS][hH]|[sS][zZ]|[bB][jJ])$', '') WHEN left(regexp_replace(ticker, '\.([sS][hH]|[sS][zZ]|[bB][jJ])$', ''), 1) IN ('4', '8') THEN 'bj' || regexp_replace(ticker, '\.([sS][hH]|[sS][zZ]|[bB][jJ])$', '') ELSE regexp_replace(ticker, '\.([sS][hH]|[sS][zZ]|[bB][jJ])$', '') END WHEN 'hk' THEN CASE WHEN length(regexp_replace(ticker, '\.[hH][kK]$', '')) >= 5 THEN regexp_replace(ticker, '\.[hH][kK]$', '') WHEN left(regexp_replace(ticker, '\.[hH][kK]$', ''), 1) IN ('+', '-') THEN left(regexp_replace(ticker, '\.[hH][kK]$', ''), 1) || lpad(substr(regexp_replace(ticker, '\.[hH][kK]$', ''), 2), 4, '0') ELSE lpad(regexp_replace(ticker, '\.[hH][kK]$', ''), 5, '0') END WHEN 'us' THEN upper(ticker) END AS symbol FROM requests
  WHERE tool IN ('stock_history', 'compare_assets') AND market IN ('a', 'hk', 'us')
  UNION ALL SELECT upper(ticker) FROM requests WHERE tool = 'asset_history'),
c AS (SELECT symbol, count(*) AS est_count FROM s WHERE symbol IS NOT NULL GROUP BY symbol)
SELECT symbol, est_count FROM c WHERE est_count > 0.01 * (SELECT sum(est_count) FROM c)
