SELECT run_date, (row_number() OVER (PARTITION BY run_date ORDER BY record_id))::INT AS position,
    id, name, state_province, state
FROM raw_breweries
QUALIFY position <= 5
