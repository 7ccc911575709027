-- Enriched rows per non-NULL status.
WITH dim AS (
{dim_movements})
SELECT variation_status, count(*) AS variation_status_count
FROM dim WHERE variation_status IS NOT NULL GROUP BY variation_status
