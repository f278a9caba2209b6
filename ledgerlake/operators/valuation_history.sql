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
news AS (
  SELECT symbol, report_date, announce_date, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM fin_statements
  WHERE report_type = 'income' AND item = '基本每股收益' AND month(report_date) = 12 AND day(report_date) = 31),
bars AS (
  SELECT symbol, trade_date, close,
         CASE WHEN starts_with(substr(symbol, 3), '6') THEN 'sh' ELSE 'sz' END || substr(symbol, 3) AS stock
  FROM cur WHERE feed = 'primary' AND market = 'a' AND asset_class = 'stock')
SELECT b.symbol, b.trade_date, b.close, n.report_date, n.value AS eps, b.close / nullif(n.value, 0) AS pe
FROM bars b LEFT JOIN news n ON n.symbol = b.stock AND n.announce_date <= b.trade_date
QUALIFY row_number() OVER (PARTITION BY b.symbol, b.trade_date ORDER BY n.report_date DESC NULLS LAST,
                           n.announce_date DESC NULLS LAST, n.value DESC NULLS LAST) = 1
