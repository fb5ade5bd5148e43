SELECT run_date, country, state_province, city, brewery_type,
    min(run_date) OVER (PARTITION BY country, state_province, city) AS place_since,
    count(*) AS qtd_breweries
FROM silver_breweries
WHERE id IS NOT NULL
GROUP BY run_date, country, state_province, city, brewery_type
