-- The poll label and poll time in each raw response's file name.
WITH l AS (
    SELECT file_name,
           CASE WHEN regexp_matches(file_name, 'trainfeed_(.*)\.json$')
                THEN regexp_extract(file_name, 'trainfeed_(.*)\.json$', 1) END AS collected_at
    FROM feed_payloads
)
SELECT file_name, collected_at,
       CASE WHEN regexp_full_match(collected_at, '\d{4}-\d{2}-\d{2}_\d{2}_\d{2}')
            THEN try_strptime(collected_at, '%Y-%m-%d_%H_%M') END AS collected_at_t
FROM l
