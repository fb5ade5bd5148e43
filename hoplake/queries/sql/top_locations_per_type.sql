WITH
-- include: snapshots
SELECT run_date, brewery_type,
    (row_number() OVER (
        PARTITION BY run_date, brewery_type ORDER BY qtd_breweries DESC, state_province NULLS FIRST
    ))::INT AS position,
    state_province, qtd_breweries,
    qtd_breweries / sum(qtd_breweries) OVER (PARTITION BY run_date, brewery_type) AS share
FROM counts
WHERE qtd_breweries > 0
QUALIFY position <= 5
