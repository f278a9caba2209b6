WITH toks AS (
  SELECT entry_id, unnest(list_concat(list_transform(regexp_extract_all(coalesce(title, ''), '[\p{L}\p{N}]+'), lambda x: lower(x)), list_transform(regexp_extract_all(coalesce(summary, ''), '[\p{L}\p{N}]+'), lambda x: lower(x)))) AS token FROM papers),
idx AS (SELECT entry_id, token, count(*) AS tf FROM toks GROUP BY ALL),
sreq AS (
  SELECT request_id, sort_by, coalesce(max_results, 10) AS k,
         list_distinct(list_transform(regexp_extract_all(coalesce(query, ''), '[\p{L}\p{N}]+'), lambda x: lower(x))) AS qtoks
  FROM requests WHERE tool = 'paper_search'),
matched AS (
  SELECT DISTINCT r.request_id, r.k, r.sort_by, i.entry_id
  FROM (SELECT request_id, k, sort_by, unnest(qtoks) AS token FROM sreq
        WHERE sort_by IN ('submitted', 'last_updated')) r
  JOIN idx i ON i.token = r.token),
ranked AS (
  SELECT m.request_id, m.k, m.entry_id, row_number() OVER (PARTITION BY m.request_id
           ORDER BY CASE WHEN m.sort_by = 'submitted' THEN p.published ELSE p.updated END DESC NULLS LAST,
                    m.entry_id) AS rank
  FROM matched m JOIN papers p ON p.entry_id = m.entry_id)
SELECT r.request_id, CAST(r.rank AS INTEGER) AS rank, p.entry_id, p.title, array_to_string(p.authors, ', ') AS authors,
       coalesce(CASE WHEN microsecond(p.published) % 1000000 <> 0 THEN strftime(p.published, '%Y-%m-%dT%H:%M:%S.%f') ELSE strftime(p.published, '%Y-%m-%dT%H:%M:%S') END || '+00:00', '') AS published, coalesce(CASE WHEN microsecond(p.updated) % 1000000 <> 0 THEN strftime(p.updated, '%Y-%m-%dT%H:%M:%S.%f') ELSE strftime(p.updated, '%Y-%m-%dT%H:%M:%S') END || '+00:00', '') AS updated, substr(p.summary, 1, 500) AS summary, p.pdf_url
FROM ranked r JOIN papers p ON p.entry_id = r.entry_id
WHERE r.rank <= r.k
