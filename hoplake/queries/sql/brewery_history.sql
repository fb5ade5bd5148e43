WITH
-- include: snapshots
, islands AS (
    SELECT *,
        day_no - row_number() OVER (PARTITION BY id, name, brewery_type, state_province ORDER BY day_no)
            AS island
    FROM listed
)
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY min(run_date)))::INT AS version,
    name, brewery_type, state_province,
    min(run_date) AS valid_from, last(next_date ORDER BY run_date) AS valid_to
FROM islands
GROUP BY id, name, brewery_type, state_province, island
