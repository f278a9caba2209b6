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
firstlist AS (
  SELECT bond_code AS listed_code,
         CASE WHEN stock_code IS NULL THEN NULL WHEN starts_with(stock_code, '6') THEN 'sh' || stock_code
              ELSE 'sz' || stock_code END AS u_symbol, stock_name AS u_name
  FROM (SELECT *, row_number() OVER (PARTITION BY bond_code ORDER BY seq, stock_code, stock_name) AS rn
        FROM cb_listing) t WHERE rn = 1),
req AS (
  SELECT request_id, CASE WHEN regexp_matches(regexp_replace(symbol, '\.(SH|SZ|sh|sz)$', ''), '^[sS][hHzZ][0-9]+$') THEN lower(regexp_replace(symbol, '\.(SH|SZ|sh|sz)$', '')) WHEN regexp_matches(regexp_replace(symbol, '\.(SH|SZ|sh|sz)$', ''), '^[0-9]{6}$') AND starts_with(regexp_replace(symbol, '\.(SH|SZ|sh|sz)$', ''), '11') THEN 'sh' || regexp_replace(symbol, '\.(SH|SZ|sh|sz)$', '') WHEN regexp_matches(regexp_replace(symbol, '\.(SH|SZ|sh|sz)$', ''), '^[0-9]{6}$') AND starts_with(regexp_replace(symbol, '\.(SH|SZ|sh|sz)$', ''), '12') THEN 'sz' || regexp_replace(symbol, '\.(SH|SZ|sh|sz)$', '') END AS symbol, CASE WHEN regexp_matches(start_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END AS s, CASE WHEN regexp_matches(end_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) END AS e
  FROM requests WHERE tool = 'cb_daily' AND (bar_period IS NULL OR bar_period = 'daily')),
cb AS (
  SELECT r.request_id, c.symbol, c.trade_date, c.close
  FROM req r JOIN cur c ON c.feed = 'primary' AND c.symbol = r.symbol AND c.trade_date BETWEEN r.s AND r.e)
SELECT cb.request_id, cb.trade_date, cb.symbol AS cb_symbol, f.u_symbol AS stock_symbol, cb.close AS cb_close,
       st.close AS stock_close
FROM cb JOIN firstlist f ON f.listed_code = substr(cb.symbol, 3)
JOIN cur st ON st.feed = 'primary' AND st.market = 'a' AND st.symbol = f.u_symbol AND st.trade_date = cb.trade_date
