-- Each non-NULL status's count and share of all rows with a status.
WITH dim AS (
{dim_movements})
SELECT variation_status, count(*) AS variation_status_count,
  count(*) / sum(count(*)) OVER () AS share
FROM dim WHERE variation_status IS NOT NULL GROUP BY variation_status
