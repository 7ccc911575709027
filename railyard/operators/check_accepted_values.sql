-- Non-NULL values outside the accepted sets, with staged-row counts.
WITH staged AS (
{stg_movements})
SELECT 'event_type' AS column_name, event_type AS value, count(*) AS n_records
FROM staged WHERE event_type NOT IN ('ARRIVAL', 'DEPARTURE') GROUP BY event_type
UNION ALL
SELECT 'variation_status', variation_status, count(*)
FROM staged WHERE variation_status NOT IN ('ON TIME', 'EARLY', 'LATE', 'OFF ROUTE') GROUP BY variation_status
