WITH days AS (
    SELECT feed_id, run_date, bool_or(task = 'gold' AND status = 'success') AS good
    FROM task_runs
    GROUP BY ALL
),
streaks AS (
    SELECT feed_id, min(run_date) AS first_date, max(run_date) AS last_date, count(*) AS n_dates
    FROM (SELECT *, sum(good::INT) OVER (PARTITION BY feed_id ORDER BY run_date) AS era FROM days)
    WHERE NOT good
    GROUP BY feed_id, era
)
SELECT *,
    (SELECT min(run_date) FROM days d WHERE d.feed_id = s.feed_id AND run_date > last_date) AS recovered_on
FROM streaks s
