WITH
-- include: field_kinds
, calendar AS (
    SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS previous_date
    FROM (SELECT DISTINCT run_date FROM file_items WHERE is_current)
),
compared AS (
    SELECT c.run_date, field, previous_date,
        max(kinds) FILTER (k.run_date = previous_date) AS old_kinds,
        max(kinds) FILTER (k.run_date = c.run_date) AS new_kinds
    FROM calendar c JOIN field_kinds k ON k.run_date IN (c.run_date, c.previous_date)
    WHERE previous_date IS NOT NULL
    GROUP BY ALL
)
SELECT run_date, field, previous_date,
    CASE WHEN old_kinds IS NULL THEN 'added' WHEN new_kinds IS NULL THEN 'removed' ELSE 'retyped' END
        AS change,
    old_kinds, new_kinds
FROM compared
WHERE old_kinds IS DISTINCT FROM new_kinds
