-- Lake object name of every distinct (toc_id, actual_timestamp), London wall time.
SELECT toc_id, actual_timestamp, stamp AS london_stamp,
  'train_mov/' || toc_id || '/' || stamp || '-' || toc_id || '.json' AS object_key
FROM (SELECT toc_id, actual_timestamp,
        strftime(timezone('Europe/London', make_timestamptz(actual_timestamp * 1000)), '%Y%m%d-%H%M%S') AS stamp
      FROM (SELECT DISTINCT toc_id, actual_timestamp FROM movements
            WHERE toc_id IS NOT NULL AND actual_timestamp IS NOT NULL))
