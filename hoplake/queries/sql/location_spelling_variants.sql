WITH spellings AS (
    SELECT state_province, lower(trim(state_province, ' ')) AS normal_form, count(*) AS n_rows
    FROM silver_breweries
    GROUP BY state_province
)
SELECT *,
    first_value(state_province) OVER (PARTITION BY normal_form ORDER BY n_rows DESC, state_province)
        AS preferred
FROM spellings
WHERE normal_form <> ''
QUALIFY count(*) OVER (PARTITION BY normal_form) > 1
