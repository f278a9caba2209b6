WITH rp AS (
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
raw AS (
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
ah AS (
  SELECT p.request_id, c.symbol, c.feed, c.trade_date, c.open, c.high, c.low, c.close, c.volume
  FROM periods p JOIN cur c ON c.symbol = upper(p.ticker)
   AND c.feed = CASE WHEN coalesce(p.use_alternate, false) THEN 'alternate' ELSE 'primary' END
   AND c.trade_date BETWEEN p.s AND p.e
  WHERE p.ticker IS NOT NULL)
SELECT request_id, trade_date, 'Open ' || symbol AS header, open AS value FROM ah
UNION ALL SELECT request_id, trade_date, 'High ' || symbol, high FROM ah
UNION ALL SELECT request_id, trade_date, 'Low ' || symbol, low FROM ah
UNION ALL SELECT request_id, trade_date, 'Close ' || symbol, close FROM ah
UNION ALL SELECT request_id, trade_date, 'Volume ' || symbol, volume FROM ah
