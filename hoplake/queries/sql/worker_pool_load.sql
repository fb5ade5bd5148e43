WITH tries AS (
    SELECT worker_pool, epoch_us(started_at) AS since, epoch_us(ended_at) AS until
    FROM (SELECT DISTINCT * FROM task_runs)
    WHERE ended_at > started_at
),
pieces AS (
    SELECT worker_pool, hour, greatest(since, hour) AS since, least(until, hour + 3600000000) AS until
    FROM tries, range(since - since % 3600000000, until, 3600000000) AS hours(hour)
),
instants AS (
    SELECT *, lead(moment) OVER (PARTITION BY worker_pool, hour ORDER BY moment) - moment AS lasts
    FROM (SELECT DISTINCT worker_pool, hour, unnest([since, until]) AS moment FROM pieces)
),
loads AS (
    SELECT instants.worker_pool, instants.hour, moment, lasts, count(*) AS running,
        count(*) FILTER (since = moment) AS started
    FROM instants JOIN pieces ON instants.worker_pool IS NOT DISTINCT FROM pieces.worker_pool
        AND instants.hour = pieces.hour AND since <= moment AND moment < until
    GROUP BY ALL
)
SELECT worker_pool, make_timestamp(hour) AS hour_start, sum(started)::BIGINT AS n_tries,
    max(running) AS peak_running, make_timestamp(first(moment ORDER BY running DESC, moment)) AS peak_at,
    sum(lasts * running) / 1e6 AS work_seconds, sum(lasts) / 1e6 AS busy_seconds
FROM loads
GROUP BY worker_pool, hour
