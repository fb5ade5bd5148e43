SELECT state_province, brewery_type, count(*) AS n_breweries
FROM silver_breweries
WHERE run_date = (SELECT max(run_date) FROM silver_breweries)
    AND id IS NOT NULL AND brewery_type IS NOT NULL AND state_province IS NOT NULL
GROUP BY state_province, brewery_type
QUALIFY sum(n_breweries) OVER (PARTITION BY state_province) >= 5
