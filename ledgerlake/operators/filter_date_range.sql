SELECT symbol, bar_time, CASE WHEN isnan(open) THEN NULL ELSE open END AS open, CASE WHEN isnan(high) THEN NULL ELSE high END AS high, CASE WHEN isnan(low) THEN NULL ELSE low END AS low, CASE WHEN isnan(close) THEN NULL ELSE close END AS close, CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
FROM cb_minute_bars
WHERE CAST(bar_time AS DATE) BETWEEN DATE '2026-06-08' AND DATE '2026-06-12'
