WITH toks AS (
  SELECT entry_id, unnest(list_concat(list_transform(regexp_extract_all(coalesce(title, ''), '[\p{L}\p{N}]+'), lambda x: lower(x)), list_transform(regexp_extract_all(coalesce(summary, ''), '[\p{L}\p{N}]+'), lambda x: lower(x)))) AS token FROM papers),
idx AS (SELECT entry_id, token, count(*) AS tf FROM toks GROUP BY ALL)
SELECT token, count(*) AS df, sum(tf) AS tf_total FROM idx GROUP BY token
