WITH
-- include: pages
SELECT run_date, feed_id, attempt, page, position, id,
    CASE WHEN is_bad THEN 'quarantine' ELSE 'bronze' END AS target
FROM page_items
