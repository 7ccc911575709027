-- Codes of staged rows that a lookup cannot match, with staged-row counts.
WITH staged AS (
{stg_movements}),
locs AS (
  SELECT description,
    CASE WHEN regexp_matches(stannox, '^[+-]?[0-9]+$') THEN TRY_CAST(stannox AS BIGINT) END AS code
  FROM rail_loc_code)
SELECT 'operator' AS kind, toc_id AS code, count(*) AS rows FROM staged
WHERE toc_id IS NULL OR toc_id = 0 OR toc_id NOT IN (SELECT toc FROM toc WHERE toc IS NOT NULL) GROUP BY toc_id
UNION ALL
SELECT 'location', loc_stanox, count(*) FROM staged
WHERE loc_stanox IS NULL OR loc_stanox NOT IN (SELECT code FROM locs WHERE code IS NOT NULL) GROUP BY loc_stanox
UNION ALL
SELECT 'original_location', original_loc_stanox, count(*) FROM staged
WHERE original_loc_stanox IS NULL OR (original_loc_stanox <> 0 AND original_loc_stanox NOT IN (SELECT code FROM locs WHERE code IS NOT NULL))
GROUP BY original_loc_stanox
UNION ALL
SELECT 'coordinates', loc_stanox, count(*) FROM staged
WHERE loc_stanox IS NULL OR loc_stanox NOT IN (SELECT stanox FROM ukrail_locations WHERE stanox IS NOT NULL) GROUP BY loc_stanox
