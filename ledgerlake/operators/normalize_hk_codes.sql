SELECT request_id, ticker, CASE WHEN length(regexp_replace(ticker, '\.[hH][kK]$', '')) >= 5 THEN regexp_replace(ticker, '\.[hH][kK]$', '') WHEN left(regexp_replace(ticker, '\.[hH][kK]$', ''), 1) IN ('+', '-') THEN left(regexp_replace(ticker, '\.[hH][kK]$', ''), 1) || lpad(substr(regexp_replace(ticker, '\.[hH][kK]$', ''), 2), 4, '0') ELSE lpad(regexp_replace(ticker, '\.[hH][kK]$', ''), 5, '0') END AS symbol FROM requests WHERE ticker IS NOT NULL
