SELECT entry_id, title, array_to_string(authors, ', ') AS authors, coalesce(CASE WHEN microsecond(published) % 1000000 <> 0 THEN strftime(published, '%Y-%m-%dT%H:%M:%S.%f') ELSE strftime(published, '%Y-%m-%dT%H:%M:%S') END || '+00:00', '') AS published,
       coalesce(CASE WHEN microsecond(updated) % 1000000 <> 0 THEN strftime(updated, '%Y-%m-%dT%H:%M:%S.%f') ELSE strftime(updated, '%Y-%m-%dT%H:%M:%S') END || '+00:00', '') AS updated, substr(summary, 1, 500) AS summary, pdf_url
FROM papers
