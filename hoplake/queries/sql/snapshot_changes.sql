WITH
-- include: snapshots
, compared AS (
    SELECT coalesce(new.run_date, old.next_date) AS run_date, coalesce(new.id, old.id) AS id,
        coalesce(old.run_date, new.previous_date) AS previous_date,
        CASE WHEN old.id IS NULL THEN 'added' WHEN new.id IS NULL THEN 'removed' ELSE 'changed' END
            AS change,
        CASE WHEN change = 'changed' THEN concat_ws(',',
            CASE WHEN new.name IS DISTINCT FROM old.name THEN 'name' END,
            CASE WHEN new.brewery_type IS DISTINCT FROM old.brewery_type THEN 'brewery_type' END,
            CASE WHEN new.address_1 IS DISTINCT FROM old.address_1 THEN 'address_1' END,
            CASE WHEN new.address_2 IS DISTINCT FROM old.address_2 THEN 'address_2' END,
            CASE WHEN new.city IS DISTINCT FROM old.city THEN 'city' END,
            CASE WHEN new.state_province IS DISTINCT FROM old.state_province THEN 'state_province' END,
            CASE WHEN new.state IS DISTINCT FROM old.state THEN 'state' END,
            CASE WHEN new.postal_code IS DISTINCT FROM old.postal_code THEN 'postal_code' END,
            CASE WHEN new.country IS DISTINCT FROM old.country THEN 'country' END,
            CASE WHEN new.longitude IS DISTINCT FROM old.longitude THEN 'longitude' END,
            CASE WHEN new.latitude IS DISTINCT FROM old.latitude THEN 'latitude' END,
            CASE WHEN new.phone IS DISTINCT FROM old.phone THEN 'phone' END,
            CASE WHEN new.website_url IS DISTINCT FROM old.website_url THEN 'website_url' END
        ) END AS changed_fields
    FROM listed new FULL JOIN listed old ON old.id = new.id AND old.next_date = new.run_date
)
SELECT * FROM compared
WHERE run_date IS NOT NULL AND previous_date IS NOT NULL AND changed_fields IS DISTINCT FROM ''
