WITH
-- include: files
, runs AS (
    SELECT 1 AS from_run, run_date, file_id, verdict FROM files WHERE is_original
    UNION ALL
    SELECT 2, run_date, file_id, verdict FROM files WHERE is_current
),
standing AS (
    SELECT from_run, run_date FROM runs
    GROUP BY from_run, run_date
    HAVING bool_and(verdict IN ('ok', 'empty')) AND bool_or(verdict = 'ok')
    QUALIFY from_run = max(from_run) OVER (PARTITION BY run_date)
),
silver AS (
    SELECT * FROM standing JOIN runs USING (from_run, run_date) JOIN file_items USING (run_date, file_id)
    QUALIFY row_number() OVER (PARTITION BY run_date, id ORDER BY file_id, position) = 1
)
SELECT run_date, item ->> 'brewery_type' AS brewery_type, location AS state_province,
    count(id) AS qtd_breweries, from_run
FROM silver
GROUP BY ALL
