SELECT DISTINCT feed_id, run_date, task,
    coalesce(ended_at, logged_at) AT TIME ZONE 'UTC' AS failed_at,
    string_split(error_text, chr(10))[1] AS error_line
FROM task_runs
WHERE try_number = 2 AND status = 'failed'
