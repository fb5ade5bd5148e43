WITH winners AS (
    SELECT min(record_id) AS final_id,
        min(record_id) FILTER ((landed_at AT TIME ZONE 'UTC')::DATE <= run_date) AS punctual_id
    FROM raw_breweries
    GROUP BY run_date, id
)
SELECT run_date, brewery_type,
    nullif(coalesce(state_province, state, 'Unknown'), '') AS state_province,
    count(id) FILTER (record_id IN (SELECT punctual_id FROM winners)) AS qtd_before,
    count(id) FILTER (record_id IN (SELECT final_id FROM winners)) AS qtd_after
FROM raw_breweries
GROUP BY 1, 2, 3
HAVING qtd_before <> qtd_after
