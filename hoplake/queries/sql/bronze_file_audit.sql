WITH
-- include: files
SELECT file_id, run_date, feed_id, verdict,
    CASE verdict WHEN 'empty' THEN 0 WHEN 'ok' THEN len(items) END AS n_records,
    strlen(content) AS n_bytes, is_current
FROM files
