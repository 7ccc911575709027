-- Total enriched rows.
WITH dim AS (
{dim_movements})
SELECT count(*) AS records FROM dim
