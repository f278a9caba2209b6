SELECT request_id, tool, CASE WHEN regexp_matches(start_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END AS start, CASE WHEN regexp_matches(end_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) END AS "end",
       start_date IS NOT NULL AND CASE WHEN regexp_matches(start_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END IS NULL AS start_bad,
       end_date IS NOT NULL AND CASE WHEN regexp_matches(end_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) END IS NULL AS end_bad, as_of, issued_at
FROM requests
