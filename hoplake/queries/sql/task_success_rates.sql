WITH
-- include: tries
SELECT run_date, task, count(*) AS n_runs, count(*) FILTER (status = 'success') AS n_succeeded,
    count(*) FILTER (try_number > 1) AS n_retried, n_succeeded / n_runs AS success_rate,
    coalesce(sum(rows_in) FILTER (status = 'success'), 0)::BIGINT AS rows_processed,
    avg(micros / 1e6) FILTER (status = 'success') AS mean_seconds
FROM (SELECT * FROM tries QUALIFY try_number = max(try_number) OVER (PARTITION BY feed_id, run_date, task))
GROUP BY run_date, task
