SELECT run_date, count(*) AS n_requests,
    count(*) - count(http_status) AS n_no_connection,
    count(*) FILTER (http_status = 429) AS n_throttled,
    count(*) FILTER (http_status >= 400) - n_throttled AS n_other_errors,
    (n_no_connection + n_throttled + n_other_errors) / n_requests AS failure_share,
    avg(elapsed_ms) FILTER (http_status < 400) AS mean_ms,
    max(elapsed_ms) FILTER (http_status < 400) AS max_ms
FROM (SELECT DISTINCT * FROM api_pages)
GROUP BY run_date
