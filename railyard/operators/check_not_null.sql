-- Staged rows whose event_type or variation_status is NULL.
WITH staged AS (
{stg_movements})
SELECT 'event_type' AS column_name, md5(coalesce(train_id, '_dbt_utils_surrogate_key_null_') || '-' || coalesce(CAST(planned_timestamp AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS trainid, train_id, planned_timestamp
FROM staged WHERE event_type IS NULL
UNION ALL
SELECT 'variation_status', md5(coalesce(train_id, '_dbt_utils_surrogate_key_null_') || '-' || coalesce(CAST(planned_timestamp AS VARCHAR), '_dbt_utils_surrogate_key_null_')), train_id, planned_timestamp
FROM staged WHERE variation_status IS NULL
