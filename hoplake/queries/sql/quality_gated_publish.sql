WITH
-- include: checked_records
, dates AS (
    SELECT run_date, count(*) AS n_rows, count(missing_fields) AS n_invalid,
        count(DISTINCT id) FILTER (missing_fields IS NULL) AS n_ids
    FROM checked
    GROUP BY run_date
),
assessed AS (
    SELECT *, n_invalid * 50 <= n_rows AND n_rows * 2 >= lag(n_rows, 1, 0) OVER (ORDER BY run_date)
        AS published
    FROM dates
)
SELECT run_date, n_rows, n_invalid, published,
    max(run_date) FILTER (published) OVER (ORDER BY run_date) AS served_date,
    arg_max(n_ids, run_date) FILTER (published) OVER (ORDER BY run_date) AS served_breweries
FROM assessed
