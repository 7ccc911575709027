-- Per London hour of day of the event time, movements and status shares.
WITH typed AS (
{typed_movements})
SELECT CAST(hour(timezone('Europe/London', make_timestamptz(epoch_us(actual_timestamp)))) AS INTEGER) AS hour,
  count(*) AS movements,
  count(*) FILTER (WHERE variation_status = 'LATE') / count(*) AS late_share,
  count(*) FILTER (WHERE variation_status = 'EARLY') / count(*) AS early_share,
  count(*) FILTER (WHERE variation_status = 'ON TIME') / count(*) AS on_time_share,
  count(*) FILTER (WHERE variation_status = 'OFF ROUTE') / count(*) AS off_route_share
FROM typed WHERE actual_timestamp IS NOT NULL GROUP BY 1
