-- Per UTC event date, each operator's share of rows per status.
WITH dim AS (
{dim_movements})
SELECT CAST(actual_timestamp AS DATE) AS event_date, company_name, variation_status,
  count(*) / sum(count(*)) OVER (PARTITION BY CAST(actual_timestamp AS DATE), company_name) AS percentage_of_variation
FROM dim GROUP BY 1, 2, 3
