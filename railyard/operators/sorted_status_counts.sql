-- Status counts numbered in ascending status order.
WITH dim AS (
{dim_movements})
SELECT CAST(row_number() OVER (ORDER BY variation_status) AS INTEGER) AS position,
  variation_status, variation_status_count
FROM (SELECT variation_status, count(*) AS variation_status_count
      FROM dim WHERE variation_status IS NOT NULL GROUP BY variation_status)
