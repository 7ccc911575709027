-- Enriched movements: typed rows left-joined to locations, operators and coordinates;
-- duplicate lookup codes multiply rows.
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
  FROM staged),
locs AS (
  SELECT description,
    CASE WHEN regexp_matches(stannox, '^[+-]?[0-9]+$') THEN TRY_CAST(stannox AS BIGINT) END AS code
  FROM rail_loc_code),
dim AS (
  SELECT t.*, o.description AS original_loc, l.description AS loc,
    coalesce(c.company_name, 'unmapped') AS company_name, u.latitude, u.longitude
  FROM typed t
  LEFT JOIN locs o ON t.original_loc_stanox = o.code AND t.original_loc_stanox <> 0
  LEFT JOIN locs l ON t.loc_stanox = l.code
  LEFT JOIN toc c ON t.toc_id = c.toc AND t.toc_id <> 0
  LEFT JOIN ukrail_locations u ON u.stanox = t.loc_stanox)
SELECT * FROM dim
