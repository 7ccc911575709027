-- (train_id, planned_timestamp) keys with more than one row.
SELECT train_id, planned_timestamp, count(*) AS rows, count(DISTINCT actual_timestamp) AS actual_times
FROM movements GROUP BY train_id, planned_timestamp HAVING count(*) > 1
