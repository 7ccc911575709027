-- Per operator, the three busy named locations with the highest late share, each movement counted once.
WITH names AS (SELECT toc AS code, min(company_name) AS company_name FROM toc GROUP BY toc),
places AS (
  SELECT code AS place, min(description) AS loc FROM (
    SELECT description, CASE WHEN regexp_matches(stannox, '^[+-]?[0-9]+$') THEN TRY_CAST(stannox AS BIGINT) END AS code
    FROM rail_loc_code)
  GROUP BY code),
per_loc AS (
  SELECT coalesce(company_name, 'unmapped') AS company_name, loc, count(*) AS movements,
    count(*) FILTER (WHERE variation_status = 'LATE') / count(*) AS late_share
  FROM (
{stg_movements}) LEFT JOIN names ON toc_id = code AND toc_id <> 0 JOIN places ON loc_stanox = place
  WHERE loc IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 20)
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY company_name ORDER BY late_share DESC, loc ASC) AS INTEGER) AS position
  FROM per_loc)
WHERE position <= 3
