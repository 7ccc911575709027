-- Rows per operator and status, and per operator.
WITH dim AS (
{dim_movements})
SELECT company_name, variation_status, count(*) AS pair_rows,
  CAST(sum(count(*)) OVER (PARTITION BY company_name) AS BIGINT) AS company_rows
FROM dim GROUP BY company_name, variation_status
