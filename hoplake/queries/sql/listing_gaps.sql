WITH
-- include: snapshots
SELECT id, min(run_date) AS first_seen, max(run_date) AS last_seen, count(*) AS n_present,
    max(day_no) - min(day_no) + 1 - n_present AS n_absent, count(DISTINCT island) - 1 AS n_gaps
FROM (SELECT *, day_no - row_number() OVER (PARTITION BY id ORDER BY day_no) AS island FROM listed)
GROUP BY id
HAVING n_absent > 0
