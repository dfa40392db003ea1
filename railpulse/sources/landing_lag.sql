-- Seconds from poll to landing for every snapshot object.
WITH f AS (
    SELECT object_id, regexp_extract(path, '[^/]*$') AS file_name, landed_at
    FROM lake_files WHERE ends_with(path, '.json') AND contains(path, 'trainfeed_')
), t AS (
    SELECT *, CASE WHEN regexp_full_match(regexp_extract(file_name, 'trainfeed_(.*)\.json$', 1),
                                          '\d{4}-\d{2}-\d{2}_\d{2}_\d{2}')
                   THEN try_strptime(regexp_extract(file_name, 'trainfeed_(.*)\.json$', 1),
                                     '%Y-%m-%d_%H_%M') END AS collected_at_t
    FROM f
)
SELECT object_id, file_name, collected_at_t,
       (epoch_us(landed_at) - epoch_us(collected_at_t)) / 1e6 AS lag_seconds,
       (epoch_us(landed_at) - epoch_us(collected_at_t)) / 1e6 > 3600 AS late
FROM t
