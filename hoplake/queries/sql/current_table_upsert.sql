WITH candidates AS (
    SELECT * FROM silver_breweries
    UNION ALL BY NAME
    SELECT * REPLACE (nullif(coalesce(state_province, state, 'Unknown'), '') AS state_province)
    FROM raw_breweries
)
SELECT id, name, brewery_type, address_1, address_2, city, state_province, state,
    postal_code, country, longitude, latitude, phone, website_url,
    run_date, min(run_date) OVER (PARTITION BY id) AS first_seen
FROM candidates
WHERE id <> ''
QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_date DESC, record_id NULLS FIRST) = 1
