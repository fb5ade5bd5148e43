WITH
-- include: snapshots
SELECT run_date, (row_number() OVER stored_order)::INT AS position,
    brewery_type, state_province, qtd_breweries
FROM counts
WINDOW stored_order AS (PARTITION BY run_date ORDER BY state_province NULLS FIRST, brewery_type NULLS FIRST)
QUALIFY position <= 10
