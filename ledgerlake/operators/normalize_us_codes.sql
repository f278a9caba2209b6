SELECT request_id, ticker, upper(ticker) AS symbol FROM requests WHERE ticker IS NOT NULL
