WITH classified AS (
    SELECT run_date, field, trim(coalesce(text, ''), ' ') AS bare,
        CASE
            WHEN bare = '' THEN 'missing'
            WHEN NOT regexp_full_match(bare, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN 'not_numeric'
            WHEN abs(TRY_CAST(bare AS DOUBLE)) <= if(field = 'longitude', 180, 90) THEN 'valid'
            ELSE 'out_of_range'
        END AS class
    FROM raw_breweries UNPIVOT INCLUDE NULLS (text FOR field IN (longitude, latitude))
)
SELECT run_date, field,
    count(*) FILTER (class = 'missing') AS n_missing,
    count(*) FILTER (class = 'not_numeric') AS n_not_numeric,
    count(*) FILTER (class = 'out_of_range') AS n_out_of_range,
    count(*) FILTER (class = 'valid') AS n_valid
FROM classified
GROUP BY run_date, field
