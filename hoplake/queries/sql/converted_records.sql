WITH
-- include: files
SELECT file_id, position, run_date, id, len(json_keys(item))::INT AS n_keys, item::VARCHAR AS record_json
FROM file_items
WHERE is_current
