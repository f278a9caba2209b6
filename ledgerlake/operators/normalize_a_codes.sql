SELECT request_id, ticker, CASE WHEN left(regexp_replace(ticker, '\.([sS][hH]|[sS][zZ]|[bB][jJ])$', ''), 1) IN ('6', '5', '9') THEN 'sh' || regexp_replace(ticker, '\.([sS][hH]|[sS][zZ]|[bB][jJ])$', '') WHEN left(regexp_replace(ticker, '\.([sS][hH]|[sS][zZ]|[bB][jJ])$', ''), 1) IN ('0', '1', '2', '3') THEN 'sz' || regexp_replace(ticker, '\.([sS][hH]|[sS][zZ]|[bB][jJ])$', '') WHEN left(regexp_replace(ticker, '\.([sS][hH]|[sS][zZ]|[bB][jJ])$', ''), 1) IN ('4', '8') THEN 'bj' || regexp_replace(ticker, '\.([sS][hH]|[sS][zZ]|[bB][jJ])$', '') ELSE regexp_replace(ticker, '\.([sS][hH]|[sS][zZ]|[bB][jJ])$', '') END AS symbol FROM requests WHERE ticker IS NOT NULL
