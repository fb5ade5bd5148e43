WITH
-- include: pages
SELECT run_date, feed_id, attempt, count(*) AS n_pages,
    min(page) FILTER (is_end AND page >= 1) AS end_page, complete,
    CASE WHEN complete THEN coalesce(sum(len(items)) FILTER (page BETWEEN 1 AND stop_page), 0)::BIGINT
        END AS n_records,
    max(landed_at) FILTER (complete AND page BETWEEN 1 AND stop_page) AT TIME ZONE 'UTC' AS completed_at
FROM pages JOIN fetches USING (run_date, feed_id, attempt)
GROUP BY run_date, feed_id, attempt, complete
