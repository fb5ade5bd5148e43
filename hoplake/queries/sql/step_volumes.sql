WITH
-- include: checked_records
, silver AS (
    SELECT run_date, brewery_type, nullif(coalesce(state_province, state, 'Unknown'), '') AS location
    FROM checked
    WHERE missing_fields IS NULL
    QUALIFY record_id = min(record_id) OVER (PARTITION BY run_date, id)
),
volumes AS (
    SELECT run_date, count(*) AS received, count(*) - count(missing_fields) AS in_bronze,
        (SELECT count(*) FROM silver s WHERE s.run_date = c.run_date) AS in_silver,
        (SELECT count(*) FROM (SELECT DISTINCT * FROM silver) s WHERE s.run_date = c.run_date) AS in_gold
    FROM checked c
    GROUP BY run_date
)
SELECT run_date, 'bronze' AS layer, received AS rows_in, in_bronze AS rows_out FROM volumes
UNION ALL SELECT run_date, 'silver', in_bronze, in_silver FROM volumes
UNION ALL SELECT run_date, 'gold', in_silver, in_gold FROM volumes
