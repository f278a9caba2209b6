WITH raw AS (
  SELECT symbol, market, asset_class, trade_date, CASE WHEN isnan(open) THEN NULL ELSE open END AS open, CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low, CASE WHEN isnan(close) THEN NULL ELSE close END AS close, CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
         CASE WHEN isnan(adj_factor) THEN NULL ELSE adj_factor END AS adj_factor, feed, landed_at
  FROM daily_bars)
SELECT label, date, close
FROM (SELECT symbol AS label, trade_date AS date, close,
             row_number() OVER (PARTITION BY symbol, trade_date ORDER BY landed_at, close) AS rn
      FROM raw WHERE feed = 'primary' AND close IS NOT NULL) t
WHERE rn = 1
