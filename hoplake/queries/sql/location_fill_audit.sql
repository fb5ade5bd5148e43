SELECT record_id, run_date, id, coalesce(state, 'Unknown') AS filled_location,
    CASE WHEN state IS NULL THEN 'default' ELSE 'state' END AS filled_from
FROM raw_breweries
WHERE state_province IS NULL
