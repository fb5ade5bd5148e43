SELECT feed_id, max(run_date) AS last_run_date,
    max(run_date) FILTER (task = 'gold' AND status = 'success') AS last_gold_date,
    ((SELECT max(run_date) FROM task_runs) - last_gold_date)::INT AS days_behind
FROM task_runs
GROUP BY feed_id
