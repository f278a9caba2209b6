SELECT r.request_id, n.code, n.name
FROM requests r JOIN security_names n ON contains(n.name, r.keyword)
WHERE r.tool = 'resolve_name' AND r.keyword IS NOT NULL AND r.keyword <> ''
