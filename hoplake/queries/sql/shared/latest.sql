latest AS (
    SELECT * FROM silver_breweries
    WHERE id IS NOT NULL
    QUALIFY run_date = max(run_date) OVER (PARTITION BY id)
)
