SELECT * FROM silver_breweries WHERE id = '1'
