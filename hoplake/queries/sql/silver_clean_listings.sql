WITH tidy AS (
    SELECT run_date, id,
        nullif(trim(regexp_replace(COLUMNS(* EXCLUDE (run_date, id)), '[ \t\n\r]+', ' ', 'g'), ' '), '')
    FROM silver_breweries
),
checked AS (
    SELECT *, coalesce(state_province, 'Unknown') AS location,
        count(*) OVER (PARTITION BY location) AS n_spelled,
        regexp_replace(phone, '[^0-9]', '', 'g') AS digits,
        coalesce(
            regexp_full_match(longitude || ';' || latitude || ';',
                '([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?;){2}')
            AND abs(TRY_CAST(longitude AS DOUBLE)) <= 180 AND abs(TRY_CAST(latitude AS DOUBLE)) <= 90,
            false
        ) AS located
    FROM tidy
)
SELECT run_date, id, name, lower(brewery_type) AS brewery_type, address_1, address_2, city,
    first_value(location) OVER (PARTITION BY lower(location) ORDER BY n_spelled DESC, location)
        AS state_province,
    state, postal_code, country,
    CASE WHEN located THEN TRY_CAST(longitude AS DOUBLE) END AS longitude,
    CASE WHEN located THEN TRY_CAST(latitude AS DOUBLE) END AS latitude,
    CASE WHEN length(digits) >= 7 THEN digits END AS phone, website_url,
    (coalesce(length(digits) < 7, false)::INT
        + if(located, 0, list_count([checked.longitude, checked.latitude])))::INT AS n_rejected
FROM checked
