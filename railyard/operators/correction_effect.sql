-- Staged movements by their status before and after the correction loaded last.
WITH newest AS (
  SELECT *, 1 AS found FROM (SELECT * FROM movements UNION ALL SELECT * FROM movement_corrections)
  WHERE lower(correction_ind) = 'true'
  QUALIFY row_number() OVER (PARTITION BY train_id, planned_timestamp ORDER BY record_loaded_at DESC, actual_timestamp NULLS LAST,
    event_type NULLS LAST, gbtt_timestamp NULLS LAST, original_loc_stanox NULLS LAST, timetable_variation NULLS LAST, original_loc_timestamp NULLS LAST,
    current_train_id NULLS LAST, delay_monitoring_point NULLS LAST, next_report_run_time NULLS LAST, reporting_stanox NULLS LAST, correction_ind NULLS LAST,
    event_source NULLS LAST, train_file_address NULLS LAST, platform NULLS LAST, division_code NULLS LAST, train_terminated NULLS LAST,
    offroute_ind NULLS LAST, variation_status NULLS LAST, train_service_code NULLS LAST, toc_id NULLS LAST, loc_stanox NULLS LAST,
    auto_expected NULLS LAST, direction_ind NULLS LAST, route NULLS LAST, planned_event_type NULLS LAST, next_report_stanox NULLS LAST,
    line_ind NULLS LAST) = 1),
changes AS (
  SELECT s.variation_status AS status_before, CASE WHEN found = 1 THEN n.variation_status ELSE s.variation_status END AS status_after
  FROM (
{stg_movements}) s LEFT JOIN newest n
    ON s.train_id IS NOT DISTINCT FROM n.train_id AND s.planned_timestamp IS NOT DISTINCT FROM n.planned_timestamp)
SELECT status_before, status_after, status_before IS DISTINCT FROM status_after AS changed, count(*) AS movements
FROM changes GROUP BY 1, 2
