WITH ids AS (
    SELECT run_date, feed_id, list_sort(list(record_id)) AS sightings,
        len(sightings) > 1 AS repeated, max(page)::BIGINT - min(page) = 1 AS on_neighbours
    FROM raw_breweries
    WHERE id <> ''
    GROUP BY run_date, feed_id, id
),
deliveries AS (
    SELECT run_date, feed_id, count(*) AS n_ids, count(*) FILTER (repeated) AS n_repeated,
        count(*) FILTER (on_neighbours) AS n_on_neighbours,
        list(sightings[1]::DOUBLE) FILTER (repeated) AS firsts,
        list(sightings[-1]::DOUBLE) FILTER (repeated) AS lasts,
        n_repeated >= 0.8 * n_ids AND list_avg(lasts) - list_avg(firsts)
            > list_stddev_pop(firsts) + list_stddev_pop(lasts) AS resent
    FROM ids
    GROUP BY run_date, feed_id
)
SELECT run_date, feed_id, n_ids, n_repeated, if(resent, 0, n_on_neighbours) AS n_shifted,
    CASE WHEN resent THEN 'resent' WHEN n_shifted > 0 THEN 'shifted' ELSE 'repeats' END AS cause
FROM deliveries
WHERE n_repeated > 0
