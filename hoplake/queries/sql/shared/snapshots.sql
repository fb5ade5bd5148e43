counts AS (
    SELECT run_date, brewery_type, state_province, count(id) AS qtd_breweries
    FROM silver_breweries
    GROUP BY ALL
),
calendar AS (
    SELECT run_date, row_number() OVER days AS day_no,
        lag(run_date) OVER days AS previous_date, lead(run_date) OVER days AS next_date
    FROM (SELECT DISTINCT run_date FROM silver_breweries)
    WINDOW days AS (ORDER BY run_date)
),
listed AS (
    SELECT * FROM silver_breweries JOIN calendar USING (run_date) WHERE id IS NOT NULL
)
