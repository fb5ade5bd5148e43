WITH
-- include: layers
, sizes AS (
    SELECT run_date, 'bronze' AS layer, count(*) AS n_rows FROM raw_breweries GROUP BY run_date
    UNION ALL SELECT run_date, 'silver', count(*) FROM silver GROUP BY run_date
    UNION ALL SELECT run_date, 'gold', count(*) FROM gold GROUP BY run_date
)
SELECT run_date, rule_id, layer, severity, min_rows, n_rows, n_rows >= min_rows AS passed
FROM sizes JOIN layer_thresholds USING (layer)
