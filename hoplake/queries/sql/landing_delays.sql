WITH delays AS (
    SELECT run_date,
        greatest((landed_at AT TIME ZONE 'UTC')::DATE - run_date, 0)::INT AS days_late,
        cume_dist() OVER (PARTITION BY run_date ORDER BY days_late) AS landed_share
    FROM raw_breweries
)
SELECT run_date, days_late, count(*) AS n_rows, landed_share
FROM delays
GROUP BY ALL
