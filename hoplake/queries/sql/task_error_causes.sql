WITH
-- include: tries
SELECT task, regexp_replace(string_split(error_text, chr(10))[1], '[0-9]+', '#', 'g') AS cause,
    count(*) AS n_failures, count(*) FILTER (try_number = 2) AS n_after_retry,
    count(DISTINCT feed_id) AS n_feeds, min(run_date) AS first_date, max(run_date) AS last_date
FROM tries
WHERE status = 'failed'
GROUP BY ALL
