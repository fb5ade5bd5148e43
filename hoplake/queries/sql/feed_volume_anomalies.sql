WITH grid AS (
    SELECT DISTINCT feed_id, unnest((SELECT list(DISTINCT run_date) FROM raw_breweries)) AS run_date
    FROM (SELECT DISTINCT feed_id FROM raw_breweries)
),
assessed AS (
    SELECT feed_id, run_date, count(record_id) AS n_rows, median(n_rows) OVER recent AS baseline
    FROM grid LEFT JOIN raw_breweries USING (feed_id, run_date)
    GROUP BY feed_id, run_date
    WINDOW recent AS (PARTITION BY feed_id ORDER BY run_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER recent >= 3
)
SELECT *,
    CASE WHEN n_rows = 0 THEN 'missing' WHEN n_rows < baseline / 2 THEN 'low'
        WHEN n_rows > baseline * 1.5 THEN 'high' END AS kind
FROM assessed
WHERE baseline > 0 AND kind IS NOT NULL
