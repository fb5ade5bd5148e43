WITH kept AS (
    SELECT run_date, arg_min(coalesce(state_province, state, 'Unknown'), record_id) AS location
    FROM raw_breweries
    GROUP BY run_date, id
)
SELECT run_date, count(*) AS total_rows,
    count(*) FILTER (location IS NULL) AS null_location_rows,
    count(*) FILTER (location = '') AS empty_location_rows,
    count(*) FILTER (location = 'Unknown') AS unknown_location_rows
FROM kept
GROUP BY run_date
