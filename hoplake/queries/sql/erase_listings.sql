WITH marked AS (
    SELECT *, record_id = min(record_id) OVER (PARTITION BY run_date, id) AS in_silver,
        [brewery_type, nullif(coalesce(state_province, state, 'Unknown'), '')] AS gold_group,
        NOT coalesce(id IN (
            SELECT id FROM raw_breweries
            WHERE id <> '' AND brewery_type = 'closed'
                AND run_date = (SELECT max(run_date) FROM raw_breweries)
        ), false) AS stays
    FROM raw_breweries
),
totals AS (
    SELECT run_date,
        [count(*), count(*) FILTER (in_silver), count(DISTINCT gold_group) FILTER (in_silver)] AS had,
        [
            count(*) FILTER (stays), count(*) FILTER (in_silver AND stays),
            count(DISTINCT gold_group) FILTER (in_silver AND stays)
        ] AS has,
        count(DISTINCT id) AS breweries_before, count(DISTINCT id) FILTER (stays) AS breweries_after
    FROM marked
    GROUP BY run_date
)
SELECT run_date, unnest(['bronze', 'silver', 'gold']) AS layer, unnest(had) AS rows_before,
    unnest(has) AS rows_after, breweries_before, breweries_after
FROM totals
