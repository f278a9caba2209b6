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
  WHERE rn = 1)
SELECT p.symbol, p.trade_date, p.close AS primary_close, a.close AS alternate_close,
       CASE WHEN p.close = 0 THEN NULL ELSE abs(a.close - p.close) / abs(p.close) END AS rel_diff
FROM cur p JOIN cur a ON a.symbol = p.symbol AND a.trade_date = p.trade_date AND a.feed = 'alternate'
WHERE p.feed = 'primary' AND p.close IS NOT NULL AND a.close IS NOT NULL
  AND CASE WHEN p.close = 0 THEN a.close <> 0 ELSE abs(a.close - p.close) / abs(p.close) > 0.001 END
