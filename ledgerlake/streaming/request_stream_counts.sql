SELECT tool, CAST(issued_at AS DATE) AS issue_day, count(*) AS n_requests,
       count(DISTINCT request_id) AS n_distinct_ids,
       count(*) FILTER (WHERE (start_date IS NOT NULL AND CASE WHEN regexp_matches(start_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END IS NULL)
                         OR (end_date IS NOT NULL AND CASE WHEN regexp_matches(end_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) END IS NULL)) AS n_bad_dates
FROM requests GROUP BY ALL
