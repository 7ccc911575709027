-- Staged movements with epoch times as UTC timestamps (seconds) and text flags as booleans.
WITH staged AS (
{stg_movements}),
typed AS (
  SELECT event_type,
    epoch_ms((gbtt_timestamp // 1000) * 1000) AS gbtt_timestamp,
    original_loc_stanox,
    epoch_ms((planned_timestamp // 1000) * 1000) AS planned_timestamp,
    timetable_variation,
    epoch_ms((original_loc_timestamp // 1000) * 1000) AS original_loc_timestamp,
    current_train_id,
    CASE WHEN lower(delay_monitoring_point) = 'true' THEN true WHEN lower(delay_monitoring_point) = 'false' THEN false END AS delay_monitoring_point,
    next_report_run_time,
    reporting_stanox,
    epoch_ms((actual_timestamp // 1000) * 1000) AS actual_timestamp,
    CASE WHEN lower(correction_ind) = 'true' THEN true WHEN lower(correction_ind) = 'false' THEN false END AS correction_ind,
    event_source,
    train_file_address,
    platform,
    division_code,
    CASE WHEN lower(train_terminated) = 'true' THEN true WHEN lower(train_terminated) = 'false' THEN false END AS train_terminated,
    train_id,
    CASE WHEN lower(offroute_ind) = 'true' THEN true WHEN lower(offroute_ind) = 'false' THEN false END AS offroute_ind,
    variation_status,
    train_service_code,
    toc_id,
    loc_stanox,
    auto_expected,
    direction_ind,
    route,
    planned_event_type,
    next_report_stanox,
    line_ind
  FROM staged)
SELECT * FROM typed
