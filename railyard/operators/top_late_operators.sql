-- The five operators with the highest late share, ties by name.
WITH dim AS (
{dim_movements})
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY late_share DESC, company_name ASC) AS INTEGER) AS position,
    company_name, late_share
  FROM (SELECT company_name, count(*) FILTER (WHERE variation_status = 'LATE') / count(*) AS late_share
        FROM dim GROUP BY company_name))
WHERE position <= 5
