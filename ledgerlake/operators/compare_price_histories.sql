WITH raw AS (
  SELECT symbol, market, asset_class, trade_date, CASE WHEN isnan(open) THEN NULL ELSE open END AS open, CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low, CASE WHEN isnan(close) THEN NULL ELSE close END AS close, CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
         CASE WHEN isnan(adj_factor) THEN NULL ELSE adj_factor END AS adj_factor, feed, landed_at
  FROM daily_bars),
cur AS (
  SELECT symbol, feed, trade_date, market, asset_class, open, high, low, close, volume, adj_factor,
         landed_at, n_landings
  FROM (SELECT *, count(*) OVER (PARTITION BY symbol, feed, trade_date) AS n_landings,
               row_number() OVER (PARTITION BY symbol, feed, trade_date
                 ORDER BY landed_at DESC, close DESC NULLS LAST, volume DESC NULLS LAST,
                          open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
                          adj_factor DESC NULLS LAST, market DESC NULLS LAST,
                          asset_class DESC NULLS LAST) AS rn
        FROM raw) t
  WHERE rn = 1),
fac AS (
  SELECT *,
    coalesce(last_value(adj_factor IGNORE NULLS) OVER (PARTITION BY market, symbol ORDER BY trade_date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 1.0) AS factor,
    coalesce(last_value(adj_factor IGNORE NULLS) OVER (PARTITION BY market, symbol ORDER BY trade_date
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 1.0) AS anchor
  FROM cur WHERE feed = 'primary'),
req AS (
  SELECT request_id, market, CASE WHEN regexp_matches(start_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END AS s, CASE WHEN regexp_matches(end_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) END AS e,
         coalesce(adjust, 'qfq') AS mode, CASE market WHEN 'a' THEN CASE WHEN left(regexp_replace(ticker, '\.([sS][hH]|[sS][zZ]|[bB][jJ])$', ''), 1) IN ('6', '5', '9') THEN 'sh' || regexp_replace(ticker, '\.([sS][hH]|[sS][zZ]|[bB][jJ])$', '') WHEN left(regexp_replace(ticker, '\.([sS][hH]|[sS][zZ]|[bB][jJ])$', ''), 1) IN ('0', '1', '2', '3') THEN 'sz' || regexp_replace(ticker, '\.([sS][hH]|[sS][zZ]|[bB][jJ])$', '') WHEN left(regexp_replace(ticker, '\.([sS][hH]|[sS][zZ]|[bB][jJ])$', ''), 1) IN ('4', '8') THEN 'bj' || regexp_replace(ticker, '\.([sS][hH]|[sS][zZ]|[bB][jJ])$', '') ELSE regexp_replace(ticker, '\.([sS][hH]|[sS][zZ]|[bB][jJ])$', '') END WHEN 'hk' THEN CASE WHEN length(regexp_replace(ticker, '\.[hH][kK]$', '')) >= 5 THEN regexp_replace(ticker, '\.[hH][kK]$', '') WHEN left(regexp_replace(ticker, '\.[hH][kK]$', ''), 1) IN ('+', '-') THEN left(regexp_replace(ticker, '\.[hH][kK]$', ''), 1) || lpad(substr(regexp_replace(ticker, '\.[hH][kK]$', ''), 2), 4, '0') ELSE lpad(regexp_replace(ticker, '\.[hH][kK]$', ''), 5, '0') END WHEN 'us' THEN upper(ticker) END AS symbol, label
  FROM requests
  WHERE tool = 'stock_history' AND market IN ('a', 'hk', 'us') AND ticker IS NOT NULL
    AND (adjust IS NULL OR adjust IN ('qfq', 'hfq', 'none'))),
ok AS (SELECT * FROM req WHERE s IS NOT NULL AND e IS NOT NULL),
cmp AS (
  SELECT r.request_id, r.symbol, f.trade_date AS date, CASE WHEN r.market = 'a' AND r.mode = 'hfq' THEN f.close * f.factor WHEN r.market = 'a' AND r.mode = 'qfq' THEN f.close * (f.factor / f.anchor) ELSE f.close END AS close
  FROM ok r JOIN fac f ON f.market = r.market AND f.symbol = r.symbol AND f.trade_date BETWEEN r.s AND r.e),
rp AS (
  SELECT request_id, ticker, use_alternate, CASE WHEN regexp_matches(start_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END AS s0, CASE WHEN regexp_matches(end_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) END AS e0, as_of, period
  FROM requests WHERE tool = 'asset_history'),
periods AS (
  SELECT request_id, ticker, use_alternate,
         CASE WHEN s0 IS NOT NULL AND e0 IS NOT NULL THEN s0 ELSE CAST(as_of - INTERVAL (CASE period WHEN '1d' THEN 1 WHEN '5d' THEN 5 WHEN '1mo' THEN 30 WHEN '3mo' THEN 90
      WHEN '6mo' THEN 180 WHEN '1y' THEN 365 WHEN '2y' THEN 730 WHEN '5y' THEN 1825 WHEN '10y' THEN 3650
      WHEN 'max' THEN 36500 ELSE 365 END) DAY AS DATE) END AS s,
         CASE WHEN s0 IS NOT NULL AND e0 IS NOT NULL THEN e0 ELSE as_of END AS e,
         CASE WHEN s0 IS NOT NULL AND e0 IS NOT NULL THEN 'explicit' ELSE 'period' END AS source
  FROM rp),
ah AS (
  SELECT p.request_id, c.symbol, c.feed, c.trade_date, c.open, c.high, c.low, c.close, c.volume
  FROM periods p JOIN cur c ON c.symbol = upper(p.ticker)
   AND c.feed = CASE WHEN coalesce(p.use_alternate, false) THEN 'alternate' ELSE 'primary' END
   AND c.trade_date BETWEEN p.s AND p.e
  WHERE p.ticker IS NOT NULL),
closes AS (
  SELECT request_id, 'stock_history' AS tool, symbol, 'primary' AS feed, date, close FROM cmp
  UNION ALL
  SELECT request_id, 'asset_history', symbol, feed, trade_date, close FROM ah),
ends AS (
  SELECT request_id, tool, symbol, feed, min(date) AS start_date, max(date) AS end_date, count(*) AS trading_days,
         max_by(close, date) / nullif(min_by(close, date), 0) * 100 AS value
  FROM closes WHERE close IS NOT NULL GROUP BY ALL)
SELECT request_id, tool, symbol, feed, start_date, end_date, trading_days, 100.0 AS base,
       round_even(value * 100, 0) / 100 AS latest, round_even((value - 100) * 100, 0) / 100 AS return_pct
FROM ends
