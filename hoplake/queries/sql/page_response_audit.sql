WITH
-- include: pages
, inspected AS (
    SELECT *,
        list_position(list_transform(items, lambda i: json_type(i) IS DISTINCT FROM 'OBJECT'), true)
            AS first_bad_position
    FROM pages
)
SELECT run_date, feed_id, attempt, page,
    CASE WHEN http_status IS NULL THEN 'no_connection' WHEN http_status >= 400 THEN 'http_error'
        WHEN document IS NULL THEN 'not_json' WHEN is_end THEN 'empty'
        WHEN items IS NULL THEN 'not_list' WHEN first_bad_position IS NOT NULL THEN 'bad_element'
        ELSE 'ok' END AS verdict,
    nullif(len(items), 0)::INT AS n_elements, first_bad_position
FROM inspected
