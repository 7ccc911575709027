-- Per operator and London day, movements and the mean and 95th percentile of minutes late.
WITH names AS (SELECT toc AS code, min(company_name) AS company_name FROM toc GROUP BY toc),
days AS (
  SELECT toc_id, CASE WHEN actual_timestamp BETWEEN -62135596800000 AND 253402300799999
      THEN CAST(timezone('Europe/London', make_timestamptz(actual_timestamp * 1000)) AS DATE) END AS london_date,
    variation_status = 'LATE' AS late, timetable_variation AS minutes
  FROM (
{stg_movements}))
SELECT toc_id, london_date, coalesce(any_value(company_name), 'unmapped') AS company_name, count(*) AS movements,
  count(*) FILTER (WHERE late) AS late_movements, avg(minutes) FILTER (WHERE late) AS mean_minutes_late,
  quantile_cont(CAST(minutes AS DOUBLE), 0.95) FILTER (WHERE late) AS p95_minutes_late
FROM days LEFT JOIN names ON toc_id = code AND toc_id <> 0 GROUP BY toc_id, london_date
