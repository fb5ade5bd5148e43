WITH sightings AS (
    SELECT run_date, day_no, unnest(['brewery_type', 'state_province', 'country']) AS field,
        unnest([brewery_type, state_province, country]) AS value
    FROM (SELECT *, dense_rank() OVER (ORDER BY run_date) AS day_no FROM raw_breweries)
),
counts AS (
    SELECT days.run_date, field, value,
        count(*) FILTER (seen.day_no = days.day_no) AS n_now,
        count(*) FILTER (seen.day_no < days.day_no) AS n_then
    FROM (SELECT DISTINCT run_date, day_no FROM sightings WHERE day_no > 1) AS days
    JOIN sightings AS seen ON seen.day_no BETWEEN days.day_no - 7 AND days.day_no
    GROUP BY ALL
),
shifts AS (
    SELECT *, n_now * sum(n_then) OVER whole - n_then * sum(n_now) OVER whole AS above,
        sum(n_now) OVER whole * sum(n_then) OVER whole AS below
    FROM counts
    WINDOW whole AS (PARTITION BY run_date, field)
)
SELECT run_date, field, sum(abs(above)) / (2 * max(below)) AS distance,
    10 * sum(abs(above)) > max(below) AS drifted, count(*) FILTER (n_then = 0) AS n_new_values,
    first(value ORDER BY abs(above) DESC, value NULLS FIRST) AS top_value,
    first(above / below ORDER BY abs(above) DESC, value NULLS FIRST) AS top_shift
FROM shifts
GROUP BY run_date, field
