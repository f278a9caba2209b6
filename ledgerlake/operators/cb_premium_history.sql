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
firstlist AS (
  SELECT bond_code AS listed_code,
         CASE WHEN stock_code IS NULL THEN NULL WHEN starts_with(stock_code, '6') THEN 'sh' || stock_code
              ELSE 'sz' || stock_code END AS u_symbol, stock_name AS u_name
  FROM (SELECT *, row_number() OVER (PARTITION BY bond_code ORDER BY seq, stock_code, stock_name) AS rn
        FROM cb_listing) t WHERE rn = 1),
bonds AS (
  SELECT DISTINCT bond_code, substr(CASE WHEN regexp_matches(regexp_replace(bond_code, '\.(SH|SZ|sh|sz)$', ''), '^[sS][hHzZ][0-9]+$') THEN lower(regexp_replace(bond_code, '\.(SH|SZ|sh|sz)$', '')) WHEN regexp_matches(regexp_replace(bond_code, '\.(SH|SZ|sh|sz)$', ''), '^[0-9]{6}$') AND starts_with(regexp_replace(bond_code, '\.(SH|SZ|sh|sz)$', ''), '11') THEN 'sh' || regexp_replace(bond_code, '\.(SH|SZ|sh|sz)$', '') WHEN regexp_matches(regexp_replace(bond_code, '\.(SH|SZ|sh|sz)$', ''), '^[0-9]{6}$') AND starts_with(regexp_replace(bond_code, '\.(SH|SZ|sh|sz)$', ''), '12') THEN 'sz' || regexp_replace(bond_code, '\.(SH|SZ|sh|sz)$', '') END, 3) AS bare FROM cb_listing),
terms AS (
  SELECT DISTINCT bond_code, conversion_price FROM cb_redemption
  WHERE conversion_price > 0 AND NOT isnan(conversion_price)),
daily AS (
  SELECT b.bond_code, t.conversion_price, c.trade_date, l.u_symbol AS stock_symbol, c.close AS cb_close,
         s.close * (s.factor / s.anchor) AS stock_close
  FROM bonds b JOIN terms t ON t.bond_code = b.bond_code JOIN firstlist l ON l.listed_code = b.bare
  JOIN cur c ON c.feed = 'primary' AND substr(c.symbol, 3) = b.bare
   AND left(c.symbol, 2) = CASE WHEN starts_with(b.bare, '11') THEN 'sh' ELSE 'sz' END
  JOIN fac s
    ON s.market = 'a' AND s.symbol = l.u_symbol AND s.trade_date = c.trade_date
  WHERE c.close IS NOT NULL AND s.close IS NOT NULL)
SELECT *, 100 / conversion_price * stock_close AS conversion_value,
       (cb_close / nullif(100 / conversion_price * stock_close, 0) - 1) * 100 AS premium_pct
FROM daily
