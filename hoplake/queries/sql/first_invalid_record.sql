WITH
-- include: checked_records
SELECT run_date, feed_id, count(*) AS n_records, count(c.missing_fields) = 0 AS accepted,
    min(c.record_no) FILTER (c.missing_fields IS NOT NULL) AS record_no,
    arg_min(c.missing_fields, c.record_no) AS missing_fields
FROM checked c
GROUP BY run_date, feed_id
