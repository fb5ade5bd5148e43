WITH
-- include: snapshots
SELECT c.run_date, brewery_type, state_province,
    count(id) FILTER (s.run_date = c.run_date) AS qtd_breweries, previous_date,
    count(id) FILTER (s.run_date = previous_date) AS qtd_previous,
    qtd_breweries - qtd_previous AS delta
FROM calendar c JOIN silver_breweries s ON s.run_date IN (c.run_date, c.previous_date)
WHERE previous_date IS NOT NULL
GROUP BY c.run_date, previous_date, brewery_type, state_province
