SELECT run_date, id, record_id, name, brewery_type,
    nullif(coalesce(state_province, state, 'Unknown'), '') AS state_province
FROM raw_breweries
