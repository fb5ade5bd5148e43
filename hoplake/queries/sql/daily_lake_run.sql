WITH
-- include: pages
, silver AS (
    SELECT * FROM fetched
    SEMI JOIN (
        SELECT run_date, feed_id, max(attempt) AS attempt FROM assessed WHERE status = 'valid' GROUP BY ALL
    ) USING (run_date, feed_id, attempt)
    QUALIFY row_number() OVER (PARTITION BY run_date, id ORDER BY feed_id, page, position) = 1
)
SELECT run_date, brewery_type,
    nullif(coalesce(item ->> 'state_province', item ->> 'state', 'Unknown'), '') AS state_province,
    count(id) AS qtd_breweries
FROM silver
GROUP BY ALL
