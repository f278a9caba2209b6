WITH rp AS (
  SELECT request_id, ticker, use_alternate, CASE WHEN regexp_matches(start_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END AS s0, CASE WHEN regexp_matches(end_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) END AS e0, as_of, period
  FROM requests WHERE tool = 'asset_history'),
periods AS (
  SELECT request_id, ticker, use_alternate,
         CASE WHEN s0 IS NOT NULL AND e0 IS NOT NULL THEN s0 ELSE CAST(as_of - INTERVAL (CASE period WHEN '1d' THEN 1 WHEN '5d' THEN 5 WHEN '1mo' THEN 30 WHEN '3mo' THEN 90
      WHEN '6mo' THEN 180 WHEN '1y' THEN 365 WHEN '2y' THEN 730 WHEN '5y' THEN 1825 WHEN '10y' THEN 3650
      WHEN 'max' THEN 36500 ELSE 365 END) DAY AS DATE) END AS s,
         CASE WHEN s0 IS NOT NULL AND e0 IS NOT NULL THEN e0 ELSE as_of END AS e,
         CASE WHEN s0 IS NOT NULL AND e0 IS NOT NULL THEN 'explicit' ELSE 'period' END AS source
  FROM rp)
SELECT request_id, s AS start_date, e AS end_date, source FROM periods
