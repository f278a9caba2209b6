WITH m AS (
  SELECT symbol, bar_time, CASE WHEN isnan(open) THEN NULL ELSE open END AS open, CASE WHEN isnan(high) THEN NULL ELSE high END AS high, CASE WHEN isnan(low) THEN NULL ELSE low END AS low, CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume FROM cb_minute_bars)
SELECT symbol, bar_time, open, high, low, close, volume, n_rows
FROM (SELECT *, count(*) OVER (PARTITION BY symbol, bar_time) AS n_rows,
             row_number() OVER (PARTITION BY symbol, bar_time ORDER BY volume DESC NULLS LAST,
               close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) AS rn
      FROM m) t WHERE rn = 1
