-- The four staged-movement checks with failing rows, distinct failing values and outcome.
WITH staged AS (
{stg_movements})
, r AS (
  SELECT 'not_null_event_type' AS check_name, count(*) FILTER (WHERE event_type IS NULL) AS failing_rows, 0 AS failing_values FROM staged
  UNION ALL
  SELECT 'accepted_values_event_type', count(*) FILTER (WHERE event_type NOT IN ('ARRIVAL', 'DEPARTURE')),
    count(DISTINCT event_type) FILTER (WHERE event_type NOT IN ('ARRIVAL', 'DEPARTURE')) FROM staged
  UNION ALL
  SELECT 'not_null_variation_status', count(*) FILTER (WHERE variation_status IS NULL), 0 FROM staged
  UNION ALL
  SELECT 'accepted_values_variation_status', count(*) FILTER (WHERE variation_status NOT IN ('ON TIME', 'EARLY', 'LATE', 'OFF ROUTE')),
    count(DISTINCT variation_status) FILTER (WHERE variation_status NOT IN ('ON TIME', 'EARLY', 'LATE', 'OFF ROUTE')) FROM staged)
SELECT check_name, CAST(failing_rows AS BIGINT) AS failing_rows, CAST(failing_values AS BIGINT) AS failing_values,
  failing_rows = 0 AS passed
FROM r
