-- What became of each file's records: repeated, rejected, without stops or loaded.
WITH {base},
raw_counts AS (
    SELECT file_name, count(*) AS n_records FROM snapshot_records GROUP BY file_name
),
outcomes AS (
    SELECT file_name,
           poll_t IS NULL OR svc_date IS NULL AS rejected,
           len(list_filter(coalesce(times, []), lambda s: s.code IS NOT NULL)) AS coded,
           len(list_filter(coalesce(times, []), lambda s: s.code IS NULL)) AS uncoded
    FROM parsed_recs
)
SELECT file_name, n_records, n_records - count(*) AS n_repeats,
       count(*) FILTER (rejected) AS n_rejected,
       count(*) FILTER (NOT rejected AND coded = 0) AS n_without_stops,
       count(*) FILTER (NOT rejected AND coded > 0) AS n_loaded,
       coalesce(sum(uncoded) FILTER (NOT rejected), 0)::BIGINT AS n_rejected_stops
FROM outcomes JOIN raw_counts USING (file_name)
GROUP BY file_name, n_records
