-- Headcode (characters 3-6) and the marker after it, per distinct train id.
SELECT train_id, substr(train_id, 3, 4) AS headcode,
  CASE WHEN length(train_id) >= 7 THEN substr(train_id, 7, 1) END AS marker
FROM (SELECT DISTINCT train_id FROM movements WHERE train_id IS NOT NULL)
