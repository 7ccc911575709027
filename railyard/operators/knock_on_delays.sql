-- Per pair of operators, how often a train is late behind another late one at the same location.
WITH moves AS (
  SELECT * FROM (
{stg_movements}) WHERE train_id IS NOT NULL AND actual_timestamp IS NOT NULL AND loc_stanox <> 0),
led AS (
  SELECT l.toc_id AS leading_toc, f.toc_id AS following_toc,
    coalesce(l.variation_status = 'LATE', false) AS ahead_late, coalesce(f.variation_status = 'LATE', false) AS late
  FROM moves f JOIN moves l ON l.loc_stanox = f.loc_stanox AND l.train_id <> f.train_id
    AND l.actual_timestamp < f.actual_timestamp AND l.actual_timestamp >= f.actual_timestamp - 900000
  QUALIFY row_number() OVER (PARTITION BY f.train_id, f.planned_timestamp
    ORDER BY l.actual_timestamp DESC, l.train_id, l.planned_timestamp NULLS LAST) = 1)
SELECT leading_toc, following_toc, count(*) AS pairs, count(*) FILTER (ahead_late) AS leader_late,
  count(*) FILTER (ahead_late AND late) AS both_late, count(*) FILTER (NOT ahead_late AND late) AS only_follower_late
FROM led GROUP BY 1, 2
