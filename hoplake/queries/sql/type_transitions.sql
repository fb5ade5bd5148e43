WITH steps AS (
    SELECT run_date, state_province,
        lag(brewery_type) OVER (PARTITION BY id ORDER BY run_date) AS from_type, brewery_type AS to_type
    FROM silver_breweries
    WHERE id IS NOT NULL AND brewery_type <> ''
)
SELECT run_date, state_province, from_type, to_type, count(*) AS n_breweries
FROM steps
WHERE from_type <> to_type
GROUP BY ALL
