-- Enriched rows per operator and non-NULL status.
WITH dim AS (
{dim_movements})
SELECT company_name, variation_status, count(*) AS variation_status_count
FROM dim WHERE variation_status IS NOT NULL GROUP BY company_name, variation_status
