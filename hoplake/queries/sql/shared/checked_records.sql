checked AS (
    SELECT *, row_number() OVER (PARTITION BY run_date, feed_id ORDER BY record_id) AS record_no,
        nullif(concat_ws(',',
            CASE WHEN coalesce(id, '') = '' THEN 'id' END,
            CASE WHEN coalesce(name, '') = '' THEN 'name' END,
            CASE WHEN coalesce(brewery_type, '') = '' THEN 'brewery_type' END
        ), '') AS missing_fields
    FROM raw_breweries
)
