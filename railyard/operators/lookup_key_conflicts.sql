-- Lookup codes held by more than one row of their lookup.
WITH locs AS (
  SELECT description,
    CASE WHEN regexp_matches(stannox, '^[+-]?[0-9]+$') THEN TRY_CAST(stannox AS BIGINT) END AS code
  FROM rail_loc_code),
codes AS (
  SELECT 'toc' AS lookup, toc AS code FROM toc
  UNION ALL SELECT 'rail_loc_code', code FROM locs
  UNION ALL SELECT 'ukrail_locations', stanox FROM ukrail_locations)
SELECT lookup, code, count(*) AS rows FROM codes WHERE code IS NOT NULL
GROUP BY lookup, code HAVING count(*) > 1
