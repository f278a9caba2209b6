WITH p AS (
  SELECT entry_id, title, updated,
         CASE WHEN regexp_matches(entry_id, '^(?s:.*)v[0-9]+$') THEN regexp_extract(entry_id, '^((?s:.*))v([0-9]+)$', 1) ELSE entry_id END AS base_id,
         CASE WHEN regexp_matches(entry_id, '^(?s:.*)v[0-9]+$') THEN CAST(regexp_extract(entry_id, '^((?s:.*))v([0-9]+)$', 2) AS BIGINT) ELSE 0 END AS version
  FROM papers)
SELECT base_id, entry_id, CAST(version AS INTEGER) AS version, n_versions, title, updated
FROM (SELECT *, count(*) OVER (PARTITION BY base_id) AS n_versions,
             row_number() OVER (PARTITION BY base_id ORDER BY version DESC, entry_id) AS rn FROM p) t
WHERE rn = 1
