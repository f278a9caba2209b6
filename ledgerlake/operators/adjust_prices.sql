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
  FROM cur WHERE feed = 'primary')
SELECT symbol, trade_date, factor, anchor,
       open * (factor / anchor) AS qfq_open, high * (factor / anchor) AS qfq_high,
       low * (factor / anchor) AS qfq_low, close * (factor / anchor) AS qfq_close,
       open * factor AS hfq_open, high * factor AS hfq_high, low * factor AS hfq_low,
       close * factor AS hfq_close
FROM fac WHERE market = 'a'
