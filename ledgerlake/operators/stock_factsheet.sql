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
sheets AS (
  SELECT symbol, report_date, item, value FROM fin_statements WHERE report_type = 'balance_sheet'
  QUALIFY rank() OVER (PARTITION BY symbol ORDER BY report_date DESC) = 1
      AND row_number() OVER (PARTITION BY symbol, report_date, item ORDER BY announce_date DESC,
                             CASE WHEN isnan(value) THEN NULL ELSE value END DESC NULLS LAST) = 1),
debt AS (
  SELECT symbol, report_date, max(CASE WHEN item = '资产总计' AND NOT isnan(value) THEN value END) AS assets,
         max(CASE WHEN item = '负债合计' AND NOT isnan(value) THEN value END) AS liabilities
  FROM sheets GROUP BY ALL),
p AS (
  SELECT symbol, trade_date, close, close * (factor / anchor) AS price, max(trade_date) OVER (PARTITION BY symbol) AS last_date
  FROM fac WHERE market = 'a' AND asset_class = 'stock' AND close IS NOT NULL),
y AS (
  SELECT *, price / nullif(lag(price) OVER w, 0) AS ratio,
         price / nullif(max(price) OVER (PARTITION BY symbol ORDER BY trade_date
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) - 1 AS fall
  FROM p WHERE trade_date >= last_date - 365 WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)),
f AS (
  SELECT symbol, substr(symbol, 3) AS code, max(trade_date) AS last_date, arg_max(close, trade_date) AS close,
         (arg_max(price, trade_date) / nullif(arg_min(price, trade_date), 0) - 1) * 100 AS return_pct,
         stddev_samp(ratio) * 100 * sqrt(252) AS volatility_pct, min(fall) * 100 AS max_drawdown_pct
  FROM y GROUP BY symbol)
SELECT f.symbol, n.name, f.last_date, f.close, f.return_pct, f.volatility_pct, f.max_drawdown_pct,
       d.report_date, d.liabilities / nullif(d.assets, 0) AS debt_ratio,
       (SELECT count(DISTINCT bond_code) FROM cb_listing c WHERE c.stock_code = f.code) AS n_convertibles
FROM f LEFT JOIN security_names n ON n.code = f.code
LEFT JOIN debt d ON d.symbol = CASE WHEN starts_with(f.code, '6') THEN 'sh' ELSE 'sz' END || f.code
