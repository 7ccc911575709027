-- Per operator, its LATE movements, each counted once, and their mean and greatest minutes late.
WITH names AS (SELECT toc AS code, min(company_name) AS company_name FROM toc GROUP BY toc)
SELECT coalesce(company_name, 'unmapped') AS company_name, count(*) AS late_movements,
  avg(timetable_variation) AS mean_minutes_late, max(timetable_variation) AS max_minutes_late
FROM (
{stg_movements}) LEFT JOIN names ON toc_id = code AND toc_id <> 0
WHERE variation_status = 'LATE' GROUP BY 1
