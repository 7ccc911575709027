-- First and last planned time after the 1970 sentinel, labelled dd-MM-yyyy in UTC.
WITH dim AS (
{dim_movements})
SELECT start_date, end_date, strftime(start_date, '%d-%m-%Y') AS start_label, strftime(end_date, '%d-%m-%Y') AS end_label
FROM (SELECT min(planned_timestamp) AS start_date, max(planned_timestamp) AS end_date
      FROM dim WHERE planned_timestamp > TIMESTAMP '1970-01-01 00:00:00')
