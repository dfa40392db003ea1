-- What the archive holds per poll date, with the repeats left out.
WITH {base},
raw_counts AS (
    SELECT collected_at, count(*) AS n_raw FROM snapshot_records GROUP BY collected_at
),
by_label AS (
    SELECT collected_at, CAST(poll_t AS DATE) AS poll_date, count(*) AS n_records,
           list(DISTINCT file_name) AS files, sum(coalesce(len(times), 0)) AS n_stops
    FROM parsed_recs
    GROUP BY ALL
)
SELECT poll_date, len(list_distinct(flatten(list(files)))) AS n_files, sum(n_records)::BIGINT AS n_records,
       sum(n_raw - n_records)::BIGINT AS n_repeats, sum(n_stops)::BIGINT AS n_stops
FROM by_label JOIN raw_counts USING (collected_at)
GROUP BY poll_date
