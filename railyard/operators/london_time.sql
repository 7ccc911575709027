-- London wall time, UTC offset and date parts of every distinct event time.
SELECT actual_timestamp, london_time,
  CAST(date_diff('minute', epoch_ms(actual_timestamp), london_time) AS INTEGER) AS utc_offset_minutes,
  CAST(london_time AS DATE) AS london_date, CAST(year(london_time) AS INTEGER) AS year,
  CAST(month(london_time) AS INTEGER) AS month, CAST(day(london_time) AS INTEGER) AS day
FROM (SELECT actual_timestamp, timezone('Europe/London', make_timestamptz(actual_timestamp * 1000)) AS london_time
      FROM (SELECT DISTINCT actual_timestamp FROM movements WHERE actual_timestamp IS NOT NULL))
