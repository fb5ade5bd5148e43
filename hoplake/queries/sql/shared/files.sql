files AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(content, '[ \t\r\n]*') OR len(items) = 0 THEN 'empty'
            WHEN NOT json_valid(content) THEN 'not_json'
            WHEN items IS NULL THEN 'not_list'
            WHEN len(list_filter(items, lambda i: json_type(i) = 'OBJECT')) < len(items)
                THEN 'bad_element'
            ELSE 'ok'
        END AS verdict,
        file_id = max(file_id) OVER (PARTITION BY run_date, feed_id) AS is_current,
        file_id = min(file_id) OVER (PARTITION BY run_date, feed_id) AS is_original
    FROM (
        SELECT *, CASE WHEN json_valid(content) THEN content END AS document,
            CASE WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]') END AS items
        FROM bronze_files
    )
),
file_items AS (
    SELECT *, item ->> 'id' AS id,
        nullif(coalesce(item ->> 'state_province', item ->> 'state', 'Unknown'), '') AS location
    FROM (
        SELECT run_date, file_id, is_current, is_original,
            generate_subscripts(items, 1)::INT AS position, unnest(items) AS item
        FROM files
        WHERE verdict = 'ok'
    )
)
