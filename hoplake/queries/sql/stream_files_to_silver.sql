WITH
-- include: files
SELECT run_date, id, file_id, item ->> 'name' AS name, item ->> 'brewery_type' AS brewery_type,
    location AS state_province
FROM file_items
WHERE file_id IN (SELECT max(file_id) FROM files WHERE verdict = 'ok' GROUP BY run_date, feed_id)
QUALIFY row_number() OVER (PARTITION BY run_date, id ORDER BY file_id, position) = 1
