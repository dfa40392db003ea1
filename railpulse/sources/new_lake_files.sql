-- Waiting snapshot files with their poll time and whether they landed over an hour late.
WITH f AS (
    SELECT object_id, regexp_extract(path, '[^/]*$') AS file_name, landed_at
    FROM lake_files WHERE starts_with(path, 'datafiles/') AND ends_with(path, '.json')
), p AS (
    SELECT *, regexp_extract(file_name, 'trainfeed_(.*)\.json$', 1) AS label FROM f
), t AS (
    SELECT object_id, file_name, landed_at,
           CASE WHEN regexp_full_match(label, '\d{4}-\d{2}-\d{2}_\d{2}_\d{2}')
                THEN try_strptime(label, '%Y-%m-%d_%H_%M') END AS collected_at_t
    FROM p
)
SELECT object_id, file_name, landed_at, collected_at_t,
       (epoch_us(landed_at) - epoch_us(collected_at_t)) / 1e6 > 3600 AS late
FROM t
