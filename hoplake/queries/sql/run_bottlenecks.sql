WITH
-- include: tries
, timed AS (
    SELECT *, sum(micros) OVER (PARTITION BY feed_id, run_date, task) AS task_micros
    FROM tries
    WHERE micros IS NOT NULL
)
SELECT feed_id, run_date,
    (epoch_us(max(ended_at)) - epoch_us(min(started_at))) / 1e6 AS elapsed_seconds,
    sum(micros) / 1e6 AS busy_seconds,
    coalesce(sum(micros) FILTER (status = 'failed'), 0) / 1e6 AS failed_seconds,
    first(task ORDER BY task_micros DESC, task) AS slowest_task,
    max(task_micros) / 1e6 AS slowest_seconds
FROM timed
GROUP BY feed_id, run_date
