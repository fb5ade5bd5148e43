WITH
-- include: checked_records
SELECT record_id, run_date, feed_id, record_no, id, missing_fields
FROM checked
WHERE missing_fields IS NOT NULL
