SELECT market, CAST(landed_at AS DATE) AS landed_day, count(*) AS n_rows,
       count(*) FILTER (WHERE epoch(landed_at) - epoch(CAST(trade_date AS TIMESTAMP)) > 86400) AS n_late,
       CAST(max(CAST(landed_at AS DATE) - trade_date) AS INTEGER) AS max_delay_days
FROM daily_bars GROUP BY ALL
