-- Staged movements: one report per (train_id, planned_timestamp), NULL keys equal:
-- the earliest actual time, ties broken by every other column, NULLs last.
WITH staged AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY train_id, planned_timestamp
      ORDER BY actual_timestamp ASC NULLS LAST,
      event_type ASC NULLS LAST,
      gbtt_timestamp ASC NULLS LAST,
      original_loc_stanox ASC NULLS LAST,
      timetable_variation ASC NULLS LAST,
      original_loc_timestamp ASC NULLS LAST,
      current_train_id ASC NULLS LAST,
      delay_monitoring_point ASC NULLS LAST,
      next_report_run_time ASC NULLS LAST,
      reporting_stanox ASC NULLS LAST,
      correction_ind ASC NULLS LAST,
      event_source ASC NULLS LAST,
      train_file_address ASC NULLS LAST,
      platform ASC NULLS LAST,
      division_code ASC NULLS LAST,
      train_terminated ASC NULLS LAST,
      offroute_ind ASC NULLS LAST,
      variation_status ASC NULLS LAST,
      train_service_code ASC NULLS LAST,
      toc_id ASC NULLS LAST,
      loc_stanox ASC NULLS LAST,
      auto_expected ASC NULLS LAST,
      direction_ind ASC NULLS LAST,
      route ASC NULLS LAST,
      planned_event_type ASC NULLS LAST,
      next_report_stanox ASC NULLS LAST,
      line_ind ASC NULLS LAST,
      record_loaded_at ASC NULLS LAST) AS rn
    FROM movements)
  WHERE rn = 1)
SELECT md5(coalesce(train_id, '_dbt_utils_surrogate_key_null_') || '-' || coalesce(CAST(planned_timestamp AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS trainid,
  event_type, gbtt_timestamp, original_loc_stanox, planned_timestamp, timetable_variation, original_loc_timestamp, current_train_id, delay_monitoring_point, next_report_run_time, reporting_stanox, actual_timestamp, correction_ind, event_source, train_file_address, platform, division_code, train_terminated, train_id, offroute_ind, variation_status, train_service_code, toc_id, loc_stanox, auto_expected, direction_ind, route, planned_event_type, next_report_stanox, line_ind, record_loaded_at, rn
FROM staged
