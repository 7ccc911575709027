-- What was held true of each movement, from when to when, as reports and corrections were loaded.
WITH reports AS (
  SELECT * EXCLUDE record_loaded_at, min(record_loaded_at) AS valid_from
  FROM (SELECT * FROM movements UNION ALL SELECT * FROM movement_corrections)
  WHERE train_id IS NOT NULL AND planned_timestamp > 0 GROUP BY ALL),
states AS (
  SELECT * FROM reports
  QUALIFY row_number() OVER (PARTITION BY train_id, planned_timestamp, valid_from ORDER BY actual_timestamp DESC NULLS LAST,
    event_type NULLS LAST, gbtt_timestamp NULLS LAST, original_loc_stanox NULLS LAST, timetable_variation NULLS LAST, original_loc_timestamp NULLS LAST,
    current_train_id NULLS LAST, delay_monitoring_point NULLS LAST, next_report_run_time NULLS LAST, reporting_stanox NULLS LAST, correction_ind NULLS LAST,
    event_source NULLS LAST, train_file_address NULLS LAST, platform NULLS LAST, division_code NULLS LAST, train_terminated NULLS LAST,
    offroute_ind NULLS LAST, variation_status NULLS LAST, train_service_code NULLS LAST, toc_id NULLS LAST, loc_stanox NULLS LAST,
    auto_expected NULLS LAST, direction_ind NULLS LAST, route NULLS LAST, planned_event_type NULLS LAST, next_report_stanox NULLS LAST,
    line_ind NULLS LAST) = 1),
numbered AS (
  SELECT *, row_number() OVER w AS place, lag(variation_status) OVER w AS status_before, lag(timetable_variation) OVER w AS minutes_before
  FROM states WINDOW w AS (PARTITION BY train_id, planned_timestamp ORDER BY valid_from)),
changes AS (
  SELECT * FROM numbered
  WHERE place = 1 OR variation_status IS DISTINCT FROM status_before OR timetable_variation IS DISTINCT FROM minutes_before)
SELECT train_id, planned_timestamp, valid_from, lead(valid_from) OVER (PARTITION BY train_id, planned_timestamp ORDER BY valid_from) AS valid_to,
  variation_status, timetable_variation
FROM changes
