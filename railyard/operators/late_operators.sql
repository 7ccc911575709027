-- Operators with more than half of their enriched rows exactly 'LATE'.
WITH dim AS (
{dim_movements})
SELECT company_name, late_share FROM (
  SELECT company_name, count(*) FILTER (WHERE variation_status = 'LATE') / count(*) AS late_share
  FROM dim GROUP BY company_name)
WHERE late_share > 0.5
