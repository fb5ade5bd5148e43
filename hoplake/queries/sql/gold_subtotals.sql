SELECT run_date, 'cell' AS level, brewery_type, state_province, count(id) AS qtd_breweries
FROM silver_breweries GROUP BY ALL
UNION ALL SELECT run_date, 'type', brewery_type, NULL, count(id) FROM silver_breweries GROUP BY ALL
UNION ALL SELECT run_date, 'location', NULL, state_province, count(id) FROM silver_breweries GROUP BY ALL
UNION ALL SELECT run_date, 'total', NULL, NULL, count(id) FROM silver_breweries GROUP BY ALL
