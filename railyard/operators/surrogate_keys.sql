-- Surrogate key of every distinct (train_id, planned_timestamp).
SELECT train_id, planned_timestamp, md5(coalesce(train_id, '_dbt_utils_surrogate_key_null_') || '-' || coalesce(CAST(planned_timestamp AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS trainid
FROM (SELECT DISTINCT train_id, planned_timestamp FROM movements)
