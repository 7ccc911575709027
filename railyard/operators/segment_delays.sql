-- Minutes lost between each pair of successive reporting locations of a train.
WITH used AS (
  SELECT *, (actual_timestamp - planned_timestamp) / 60000 AS delay FROM (
{stg_movements}) WHERE planned_timestamp > 0 AND train_id IS NOT NULL AND actual_timestamp IS NOT NULL),
legs AS (
  SELECT loc_stanox AS from_stanox, lead(loc_stanox) OVER o AS to_stanox, lead(delay) OVER o - delay AS lost,
    lead(planned_timestamp) OVER o - planned_timestamp AS apart
  FROM used WINDOW o AS (PARTITION BY train_id ORDER BY planned_timestamp))
SELECT from_stanox, to_stanox, count(*) AS legs, count(*) FILTER (WHERE lost > 0) AS legs_losing_time, avg(lost) AS mean_minutes_lost
FROM legs WHERE apart <= 86400000 AND from_stanox <> 0 AND to_stanox <> 0 GROUP BY 1, 2
