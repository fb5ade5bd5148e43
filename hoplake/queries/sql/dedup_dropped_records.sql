WITH marked AS (
    SELECT *, min(record_id) OVER (PARTITION BY run_date, id) AS kept_record_id FROM raw_breweries
)
SELECT lost.record_id, lost.run_date, lost.id, kept_record_id,
    concat_ws(',',
        CASE WHEN lost.name IS DISTINCT FROM kept.name THEN 'name' END,
        CASE WHEN lost.brewery_type IS DISTINCT FROM kept.brewery_type THEN 'brewery_type' END,
        CASE WHEN lost.address_1 IS DISTINCT FROM kept.address_1 THEN 'address_1' END,
        CASE WHEN lost.address_2 IS DISTINCT FROM kept.address_2 THEN 'address_2' END,
        CASE WHEN lost.city IS DISTINCT FROM kept.city THEN 'city' END,
        CASE WHEN lost.state_province IS DISTINCT FROM kept.state_province THEN 'state_province' END,
        CASE WHEN lost.state IS DISTINCT FROM kept.state THEN 'state' END,
        CASE WHEN lost.postal_code IS DISTINCT FROM kept.postal_code THEN 'postal_code' END,
        CASE WHEN lost.country IS DISTINCT FROM kept.country THEN 'country' END,
        CASE WHEN lost.longitude IS DISTINCT FROM kept.longitude THEN 'longitude' END,
        CASE WHEN lost.latitude IS DISTINCT FROM kept.latitude THEN 'latitude' END,
        CASE WHEN lost.phone IS DISTINCT FROM kept.phone THEN 'phone' END,
        CASE WHEN lost.website_url IS DISTINCT FROM kept.website_url THEN 'website_url' END
    ) AS differing_fields
FROM marked lost JOIN raw_breweries kept ON kept.record_id = kept_record_id
WHERE lost.record_id <> kept_record_id
