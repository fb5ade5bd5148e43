SELECT run_date, brewery_type, state_province, count(id) AS qtd_breweries
FROM silver_breweries
GROUP BY ALL
