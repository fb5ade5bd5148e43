SELECT run_date, id, count(*) AS n_rows, count(DISTINCT feed_id) AS n_feeds,
    count(DISTINCT (id, name, brewery_type, address_1, address_2, city, state_province, state,
    postal_code, country, longitude, latitude, phone, website_url)) AS n_versions
FROM raw_breweries
GROUP BY run_date, id
HAVING n_rows > 1
