SELECT date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AS window_start, count(*) AS n_records,
    count(*) - count(*) FILTER (id <> '' AND name <> '' AND brewery_type <> '') AS n_invalid,
    count(*) FILTER (coalesce(state_province, state) IS NULL) AS n_unlocated,
    count(*) FILTER (landed_at > fetched_at + INTERVAL 1 HOUR) AS n_late
FROM raw_breweries
GROUP BY window_start
