SELECT run_date, field, count(*) AS n_rows,
    count(*) FILTER (text IS NULL) AS n_null, count(*) FILTER (text = '') AS n_empty,
    (n_null + n_empty) / n_rows AS missing_share
FROM raw_breweries UNPIVOT INCLUDE NULLS (text FOR field IN (id, name, brewery_type))
GROUP BY run_date, field
