-- One row per train run: reports in order of event time, cut at gaps of over 24 hours.
WITH used AS (
  SELECT * FROM (
{stg_movements}) WHERE train_id IS NOT NULL AND actual_timestamp BETWEEN -62135596800000 AND 253402300799999),
cuts AS (
  SELECT *, CAST(coalesce(actual_timestamp - lag(actual_timestamp) OVER o > 86400000, false) AS INTEGER) AS cut
  FROM used WINDOW o AS (PARTITION BY train_id ORDER BY actual_timestamp, planned_timestamp NULLS LAST)),
runs AS (
  SELECT *, sum(cut) OVER (PARTITION BY train_id ORDER BY actual_timestamp, planned_timestamp NULLS LAST) AS run FROM cuts),
ends AS (
  SELECT *, row_number() OVER (PARTITION BY train_id, run ORDER BY actual_timestamp, planned_timestamp NULLS LAST) AS place,
    count(*) OVER (PARTITION BY train_id, run) AS n FROM runs)
SELECT train_id, epoch_ms((min(actual_timestamp) // 1000) * 1000) AS started_at, epoch_ms((max(actual_timestamp) // 1000) * 1000) AS ended_at,
  max(toc_id) FILTER (WHERE place = 1) AS toc_id, max(loc_stanox) FILTER (WHERE place = 1) AS origin_stanox,
  max(loc_stanox) FILTER (WHERE place = n) AS destination_stanox, count(*) AS reports,
  count(*) FILTER (WHERE variation_status = 'LATE') AS late_reports, max(variation_status) FILTER (WHERE place = n) AS final_status,
  max(timetable_variation) FILTER (WHERE place = n) AS final_variation,
  coalesce(bool_or(lower(train_terminated) = 'true'), false) AS terminated
FROM ends GROUP BY train_id, run
