WITH
-- include: layers
SELECT run_date, record_id,
    id, name, brewery_type, address_1, address_2, city, state_province, state,
    postal_code, country, longitude, latitude, phone, website_url
FROM silver
