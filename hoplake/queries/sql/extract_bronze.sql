WITH
-- include: pages
SELECT run_date, feed_id, attempt, status, n_records,
    CASE WHEN status = 'invalid' THEN first_bad END AS first_bad_record,
    status = 'valid' AND attempt = max(attempt) OVER (PARTITION BY run_date, feed_id, status) AS stored
FROM assessed
