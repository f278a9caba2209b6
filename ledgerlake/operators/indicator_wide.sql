WITH mreq AS (
  SELECT request_id, indicator, start_year, end_year,
         list_distinct(list_transform(string_split(country, ','),
             lambda x: upper(regexp_replace(x, '^[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')))) AS items,
         list_transform(string_split(country, ','),
             lambda x: upper(regexp_replace(x, '^[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))) AS raw_items
  FROM requests
  WHERE tool = 'indicator_series' AND country IS NOT NULL AND start_year IS NOT NULL AND end_year IS NOT NULL AND start_year <= end_year),
series AS (
  SELECT r.request_id, m.indicator, m.country, m.year, CASE WHEN isnan(m.value) THEN NULL ELSE m.value END AS value
  FROM mreq r JOIN macro_indicators m ON m.indicator = r.indicator AND m.year BETWEEN r.start_year AND r.end_year
   AND (CASE WHEN len(r.raw_items) = 1 AND r.raw_items[1] = 'ALL' THEN true
             ELSE list_contains(r.items, m.country) END)),
cells AS (SELECT request_id, country, year, max(value) AS value FROM series GROUP BY ALL),
grid AS (
  SELECT c.request_id, c.country, unnest(range(r.start_year, r.end_year + 1)) AS year
  FROM (SELECT DISTINCT request_id, country FROM series) c JOIN mreq r ON r.request_id = c.request_id)
SELECT g.request_id, g.country, CAST(g.year AS INTEGER) AS year, c.value
FROM grid g LEFT JOIN cells c ON c.request_id = g.request_id AND c.country = g.country AND c.year = g.year
