-- Operator and status counts with the operator total and its rank by total.
WITH dim AS (
{dim_movements})
, counts AS (
  SELECT company_name, variation_status, count(*) AS variation_status_count
  FROM dim WHERE variation_status IS NOT NULL GROUP BY company_name, variation_status),
totals AS (
  SELECT *, CAST(sum(variation_status_count) OVER (PARTITION BY company_name) AS BIGINT) AS company_total FROM counts)
SELECT *, CAST(dense_rank() OVER (ORDER BY company_total DESC, company_name ASC) AS INTEGER) AS position
FROM totals
