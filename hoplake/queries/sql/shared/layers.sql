silver AS (
    SELECT * REPLACE (nullif(coalesce(state_province, state, 'Unknown'), '') AS state_province)
    FROM raw_breweries
    WHERE record_id IN (SELECT min(record_id) FROM raw_breweries GROUP BY run_date, id)
),
gold AS (
    SELECT run_date, brewery_type, state_province, count(id) AS qtd_breweries
    FROM silver
    GROUP BY ALL
)
