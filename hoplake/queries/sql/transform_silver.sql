WITH
-- include: files
SELECT run_date, id,
    item ->> 'name' AS name,
    item ->> 'brewery_type' AS brewery_type,
    item ->> 'address_1' AS address_1,
    item ->> 'address_2' AS address_2,
    item ->> 'city' AS city,
    location AS state_province,
    item ->> 'state' AS state,
    item ->> 'postal_code' AS postal_code,
    item ->> 'country' AS country,
    item ->> 'longitude' AS longitude,
    item ->> 'latitude' AS latitude,
    item ->> 'phone' AS phone,
    item ->> 'website_url' AS website_url
FROM file_items
WHERE is_current
    AND run_date NOT IN (SELECT run_date FROM files WHERE is_current AND verdict NOT IN ('ok', 'empty'))
QUALIFY row_number() OVER (PARTITION BY run_date, id ORDER BY file_id, position) = 1
