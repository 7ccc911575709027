-- Share of each operator's enriched rows per status (NULL status its own group).
WITH dim AS (
{dim_movements})
SELECT count(*) / sum(count(*)) OVER (PARTITION BY company_name) AS percentage_of_variation,
  variation_status, company_name
FROM dim GROUP BY company_name, variation_status
