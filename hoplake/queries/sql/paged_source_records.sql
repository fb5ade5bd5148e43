WITH
-- include: pages
SELECT run_date, feed_id, attempt, record_no, page, position, id, name, brewery_type FROM fetched
