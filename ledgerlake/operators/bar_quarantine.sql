WITH raw AS (
  SELECT symbol, market, asset_class, trade_date, CASE WHEN isnan(open) THEN NULL ELSE open END AS open, CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low, CASE WHEN isnan(close) THEN NULL ELSE close END AS close, CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
         CASE WHEN isnan(adj_factor) THEN NULL ELSE adj_factor END AS adj_factor, feed, landed_at
  FROM daily_bars),
checked AS (
  SELECT *, CASE
    WHEN close IS NULL THEN 'null_close'
    WHEN open IS NULL OR high IS NULL OR low IS NULL THEN 'null_price'
    WHEN open < 0 OR high < 0 OR low < 0 OR close < 0 OR coalesce(volume < 0, false) THEN 'negative'
    WHEN high < low THEN 'high_low'
    WHEN open > high OR open < low OR close > high OR close < low THEN 'outside_range'
    WHEN market IS NULL OR market NOT IN ('a', 'hk', 'us') THEN 'bad_market' END AS reason
  FROM raw)
SELECT symbol, feed, trade_date, landed_at, close, reason FROM checked WHERE reason IS NOT NULL
