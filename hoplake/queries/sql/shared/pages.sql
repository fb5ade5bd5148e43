pages AS (
    SELECT *,
        CASE WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]') END AS items,
        coalesce(CASE
            WHEN json_type(document) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN document::DOUBLE = 0
            ELSE document::VARCHAR IN ('[]', '{}', '""', 'false', 'null')
        END, false) AS is_end
    FROM (
        SELECT *, CASE WHEN http_status < 400 AND json_valid(body) THEN json(body) END AS document
        FROM (SELECT DISTINCT * FROM api_pages)
    )
),
page_items AS (
    SELECT *, item ->> 'id' AS id, item ->> 'name' AS name, item ->> 'brewery_type' AS brewery_type,
        NOT coalesce(id <> '' AND name <> '' AND brewery_type <> '', false) AS is_bad
    FROM (
        SELECT run_date, feed_id, attempt, page,
            generate_subscripts(items, 1)::INT AS position, unnest(items) AS item
        FROM pages
    )
),
fetches AS (
    SELECT run_date, feed_id, attempt,
        list_min(list_filter(range(1, n + 2), lambda p: NOT list_contains(filled, p))) AS stop_page,
        list_contains(ends, stop_page) AS complete
    FROM (
        SELECT run_date, feed_id, attempt, count(*) AS n,
            coalesce(list(page) FILTER (len(items) > 0), []) AS filled,
            coalesce(list(page) FILTER (is_end), []) AS ends
        FROM pages
        GROUP BY ALL
    )
),
fetched AS (
    SELECT page_items.*,
        row_number() OVER (PARTITION BY run_date, feed_id, attempt ORDER BY page, position) AS record_no
    FROM page_items JOIN fetches USING (run_date, feed_id, attempt)
    WHERE page >= 1 AND page < stop_page
),
assessed AS (
    SELECT run_date, feed_id, attempt, complete, count(record_no) AS n_records,
        min(record_no) FILTER (is_bad) AS first_bad,
        CASE WHEN NOT complete THEN 'failed' WHEN n_records = 0 THEN 'empty'
            WHEN first_bad IS NOT NULL THEN 'invalid' ELSE 'valid' END AS status
    FROM fetches LEFT JOIN fetched USING (run_date, feed_id, attempt)
    GROUP BY run_date, feed_id, attempt, complete
)
