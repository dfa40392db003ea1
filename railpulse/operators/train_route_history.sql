-- Runs of successive trips of a train with the same endpoints (those of the trip's latest poll).
WITH trips AS (
    SELECT train_id, instance,
           CAST(try_strptime(instance, '%Y-%m-%d') AS DATE) AS day,
           struct_pack(f := "from", t := "to") AS ends,
           row_number() OVER (
               PARTITION BY train_id, instance
               ORDER BY try_strptime(array_to_string(string_split(collected_at, '_')[1:3], '_'), '%Y-%m-%d_%H_%M') DESC,
                        "from" ASC NULLS FIRST, "to" ASC NULLS FIRST
           ) AS nth
    FROM regional_records
    WHERE regexp_full_match(array_to_string(string_split(collected_at, '_')[1:3], '_'), '\d{4}-\d{2}-\d{2}_\d{2}_\d{2}')
      AND try_strptime(array_to_string(string_split(collected_at, '_')[1:3], '_'), '%Y-%m-%d_%H_%M') IS NOT NULL
      AND regexp_full_match(instance, '\d{4}-\d{2}-\d{2}')
      AND try_strptime(instance, '%Y-%m-%d') IS NOT NULL
      AND len(list_filter(times, lambda s: s.code IS NOT NULL)) > 0
),
numbered AS (
    -- Within one run, the two row numbers grow alike.
    SELECT *, row_number() OVER (PARTITION BY train_id ORDER BY day)
              - row_number() OVER (PARTITION BY train_id, ends ORDER BY day) AS run
    FROM trips
    WHERE nth = 1
),
runs AS (
    SELECT train_id, min(day) AS valid_from, ends, count(*) AS n_trips
    FROM numbered
    GROUP BY train_id, ends, run
)
SELECT train_id, valid_from, lead(valid_from) OVER (PARTITION BY train_id ORDER BY valid_from) AS valid_to,
       ends.f AS from_loc, ends.t AS to_loc, n_trips
FROM runs
