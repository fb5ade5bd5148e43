WITH
-- include: tries
, timed AS (
    SELECT *, micros / 1e6 AS actual_seconds,
        run_date IN (SELECT DISTINCT run_date FROM task_runs ORDER BY run_date DESC LIMIT 7) AS recent
    FROM tries
    WHERE status = 'success' AND micros IS NOT NULL
)
SELECT feed_id, run_date, task, try_number, actual_seconds,
    median(actual_seconds) FILTER (NOT recent) OVER (PARTITION BY task) AS usual_seconds
FROM timed
QUALIFY recent
