-- Location lookup with the code as an integer; bad codes NULL, rows kept.
SELECT crs, tiploc, description,
  CASE WHEN regexp_matches(stannox, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(stannox) AS BIGINT) END AS stannox
FROM rail_loc_code
