SELECT record_id, brewery_type
FROM raw_breweries r
WHERE coalesce(brewery_type, '') = ''
    OR (id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM silver_breweries s WHERE s.id = r.id))
