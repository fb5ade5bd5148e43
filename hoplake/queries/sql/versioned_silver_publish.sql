WITH landed AS (SELECT *, make_timestamp(epoch_us(landed_at))::DATE AS landed_on FROM raw_breweries),
versions AS (
    SELECT run_date, landed_on,
        row_number() OVER (PARTITION BY run_date ORDER BY landed_on)::INT AS version
    FROM (SELECT DISTINCT run_date, landed_on FROM landed)
    QUALIFY row_number() OVER (PARTITION BY run_date ORDER BY landed_on DESC) <= 2
),
silver AS (
    SELECT versions.*, id, brewery_type,
        nullif(coalesce(state_province, state, 'Unknown'), '') AS state_province
    FROM versions JOIN landed USING (run_date)
    WHERE landed.landed_on <= versions.landed_on
    QUALIFY record_id = min(record_id) OVER (PARTITION BY run_date, version, id)
)
SELECT run_date, version, landed_on, brewery_type, state_province, count(id) AS qtd_breweries
FROM silver
GROUP BY ALL
