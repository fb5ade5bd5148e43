SELECT run_date, id, name, brewery_type, city, state_province, state, country
FROM silver_breweries
WHERE state_province = 'Unknown'
