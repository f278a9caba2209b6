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
  WHERE tool = 'compare_assets' AND market IN ('a', 'hk', 'us') AND ticker IS NOT NULL
    AND (adjust IS NULL OR adjust IN ('qfq', 'hfq', 'none'))),
ok AS (SELECT * FROM req WHERE s IS NOT NULL AND e IS NOT NULL),
cmp AS (
  SELECT r.label, f.trade_date AS date, CASE WHEN r.market = 'a' AND r.mode = 'hfq' THEN f.close * f.factor WHEN r.market = 'a' AND r.mode = 'qfq' THEN f.close * (f.factor / f.anchor) ELSE f.close END AS close
  FROM ok r JOIN fac f ON f.market = r.market AND f.symbol = r.symbol AND f.trade_date BETWEEN r.s AND r.e),
clean AS (SELECT label, date, min(close) AS close FROM cmp WHERE close IS NOT NULL GROUP BY label, date),
rebased AS (
  SELECT label, date,
         close / nullif(first_value(close) OVER (PARTITION BY label ORDER BY date), 0) * 100 AS value
  FROM clean),
b AS (SELECT split_part(label, ':', 1) AS batch, label, date, value FROM rebased WHERE label IS NOT NULL),
labels AS (SELECT DISTINCT batch, label FROM b),
both_known AS (
  SELECT x.batch, x.label AS label_a, y.label AS label_b, x.date, x.value AS a, y.value AS b
  FROM b x JOIN b y ON y.batch = x.batch AND y.date = x.date AND x.label < y.label
  WHERE x.value IS NOT NULL AND y.value IS NOT NULL),
moves AS (
  SELECT batch, label_a, label_b,
         a / nullif(lag(a) OVER w, 0) - 1 AS ra, b / nullif(lag(b) OVER w, 0) - 1 AS rb
  FROM both_known WINDOW w AS (PARTITION BY batch, label_a, label_b ORDER BY date)),
found AS (
  SELECT batch, label_a, label_b, count(*) AS n,
         CASE WHEN min(ra) < max(ra) AND min(rb) < max(rb) THEN corr(ra, rb) END AS correlation
  FROM moves WHERE ra IS NOT NULL AND rb IS NOT NULL GROUP BY ALL)
SELECT x.batch, x.label AS label_a, y.label AS label_b, coalesce(f.n, 0) AS n_returns, f.correlation
FROM labels x JOIN labels y ON y.batch = x.batch AND x.label < y.label
LEFT JOIN found f ON f.batch = x.batch AND f.label_a = x.label AND f.label_b = y.label
