tries AS (
    SELECT DISTINCT *,
        CASE WHEN ended_at >= started_at THEN epoch_us(ended_at) - epoch_us(started_at) END AS micros
    FROM task_runs
)
