-- Punctuality per train and route period, each trip in the period that holds its service date.
WITH {regional_base},
ends AS (
    SELECT train_id, svc_date, struct_pack(f := "from", t := "to") AS ends
    FROM (
        SELECT *, row_number() OVER (PARTITION BY train_id, svc_date
                                     ORDER BY poll_t DESC, "from" ASC NULLS FIRST, "to" ASC NULLS FIRST) AS nth
        FROM valid WHERE len(list_filter(times, lambda s: s.code IS NOT NULL)) > 0
    ) WHERE nth = 1
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY train_id ORDER BY svc_date)
              - row_number() OVER (PARTITION BY train_id, ends ORDER BY svc_date) AS run
    FROM ends
),
periods AS (
    SELECT train_id, ends, run, min(svc_date) AS valid_from FROM runs GROUP BY ALL
),
figures AS (
    SELECT p.train_id, p.valid_from, p.ends.f AS from_loc, p.ends.t AS to_loc,
           count(d.delay_minutes) AS n_trips, count(*) FILTER (WHERE d.delay_minutes > 5) AS n_late,
           avg(d.delay_minutes) AS avg_delay
    FROM periods p
    JOIN runs r ON r.train_id = p.train_id AND r.ends IS NOT DISTINCT FROM p.ends AND r.run = p.run
    LEFT JOIN trip_delay d ON d.train_id = r.train_id AND d.train_instance_date = r.svc_date
    GROUP BY ALL
)
SELECT *, avg_delay - lag(avg_delay) OVER (PARTITION BY train_id ORDER BY valid_from) AS avg_delay_change
FROM figures
