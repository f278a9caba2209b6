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
per AS (
  SELECT symbol, feed, min(trade_date) AS first_date, max(trade_date) AS last_date,
         count(DISTINCT trade_date) AS n_bars, count(*) AS n_rows,
         count(*) FILTER (WHERE epoch(landed_at) - epoch(CAST(trade_date AS TIMESTAMP)) > 86400) AS n_late
  FROM raw GROUP BY symbol, feed),
nulls AS (SELECT symbol, feed, count(*) FILTER (WHERE close IS NULL) AS n_null_close FROM cur GROUP BY ALL)
SELECT p.symbol, p.feed, p.first_date, p.last_date, p.n_bars, p.n_rows, n.n_null_close,
       p.n_rows - p.n_bars AS n_repeats, p.n_late
FROM per p JOIN nulls n ON n.symbol = p.symbol AND n.feed = p.feed
