-- Shared definitions for the DuckDB statements of the observation-based jobs: valid records
-- (exact repeats once), parsed poll times and service dates, flattened stop elements with
-- parsed times, each trip's numbered stops, and the numbered observations.
-- Instants are computed by hand (local time minus the written offset) and returned as
-- naive UTC timestamps.
recs AS (
    SELECT DISTINCT train_id, collected_at, instance, "from", "to", arrived, departed,
           lat, lng, speed, direction, times, file_name
    FROM snapshot_records
),
parsed_recs AS (
    SELECT *,
           CASE WHEN regexp_full_match(array_to_string(string_split(collected_at, '_')[1:3], '_'),
                                       '\d{4}-\d{2}-\d{2}_\d{2}_\d{2}')
                THEN try_strptime(array_to_string(string_split(collected_at, '_')[1:3], '_'),
                                  '%Y-%m-%d_%H_%M') END AS poll_t,
           CASE WHEN regexp_full_match(instance, '\d{4}-\d{2}-\d{2}')
                THEN CAST(try_strptime(instance, '%Y-%m-%d') AS DATE) END AS svc_date
    FROM recs
),
valid AS (
    SELECT * FROM parsed_recs WHERE poll_t IS NOT NULL AND svc_date IS NOT NULL
),
raw_elements AS (
    SELECT v.*, u.s AS s, CAST(u.pos AS INTEGER) AS array_position
    FROM valid v, unnest(v.times) WITH ORDINALITY AS u(s, pos)
),
texts AS (
    SELECT *,
           s.arrival.scheduled AS t_arr_s, s.arrival.estimated AS t_arr_e,
           s.departure.scheduled AS t_dep_s, s.departure.estimated AS t_dep_e,
           s.scheduled AS t_sched
    FROM raw_elements
    WHERE s.code IS NOT NULL
),
elements AS (
    SELECT train_id, svc_date AS train_instance_date, instance, collected_at, poll_t,
           file_name, "from", "to", arrived, departed, array_position,
           s.code AS code, s.station AS station, s.estimated AS estimated, s.eta AS eta,
           s.diff AS diff, s.diffMin AS diffMin,
           lat AS latitude, lng AS longitude, speed, direction,
           CASE WHEN regexp_full_match(t_sched, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}([+-]\d{2}:\d{2}|Z)')
                THEN try_strptime(substr(t_sched, 1, 19), '%Y-%m-%dT%H:%M:%S')
                     - to_minutes(CAST(CASE WHEN substr(t_sched, 20) = 'Z' THEN 0
                                  ELSE (CASE WHEN substr(t_sched, 20, 1) = '-' THEN -1 ELSE 1 END)
                                       * (CAST(substr(t_sched, 21, 2) AS INTEGER) * 60
                                          + CAST(substr(t_sched, 24, 2) AS INTEGER)) END AS BIGINT))
           END AS scheduled,
           CASE WHEN regexp_full_match(t_arr_s, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}([+-]\d{2}:\d{2}|Z)')
                THEN try_strptime(substr(t_arr_s, 1, 19), '%Y-%m-%dT%H:%M:%S')
                     - to_minutes(CAST(CASE WHEN substr(t_arr_s, 20) = 'Z' THEN 0
                                  ELSE (CASE WHEN substr(t_arr_s, 20, 1) = '-' THEN -1 ELSE 1 END)
                                       * (CAST(substr(t_arr_s, 21, 2) AS INTEGER) * 60
                                          + CAST(substr(t_arr_s, 24, 2) AS INTEGER)) END AS BIGINT))
           END AS arrival_scheduled,
           CASE WHEN regexp_full_match(t_arr_e, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}([+-]\d{2}:\d{2}|Z)')
                THEN try_strptime(substr(t_arr_e, 1, 19), '%Y-%m-%dT%H:%M:%S')
                     - to_minutes(CAST(CASE WHEN substr(t_arr_e, 20) = 'Z' THEN 0
                                  ELSE (CASE WHEN substr(t_arr_e, 20, 1) = '-' THEN -1 ELSE 1 END)
                                       * (CAST(substr(t_arr_e, 21, 2) AS INTEGER) * 60
                                          + CAST(substr(t_arr_e, 24, 2) AS INTEGER)) END AS BIGINT))
           END AS arrival_eta,
           CASE WHEN regexp_full_match(t_dep_s, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}([+-]\d{2}:\d{2}|Z)')
                THEN try_strptime(substr(t_dep_s, 1, 19), '%Y-%m-%dT%H:%M:%S')
                     - to_minutes(CAST(CASE WHEN substr(t_dep_s, 20) = 'Z' THEN 0
                                  ELSE (CASE WHEN substr(t_dep_s, 20, 1) = '-' THEN -1 ELSE 1 END)
                                       * (CAST(substr(t_dep_s, 21, 2) AS INTEGER) * 60
                                          + CAST(substr(t_dep_s, 24, 2) AS INTEGER)) END AS BIGINT))
           END AS departure_scheduled,
           CASE WHEN regexp_full_match(t_dep_e, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}([+-]\d{2}:\d{2}|Z)')
                THEN try_strptime(substr(t_dep_e, 1, 19), '%Y-%m-%dT%H:%M:%S')
                     - to_minutes(CAST(CASE WHEN substr(t_dep_e, 20) = 'Z' THEN 0
                                  ELSE (CASE WHEN substr(t_dep_e, 20, 1) = '-' THEN -1 ELSE 1 END)
                                       * (CAST(substr(t_dep_e, 21, 2) AS INTEGER) * 60
                                          + CAST(substr(t_dep_e, 24, 2) AS INTEGER)) END AS BIGINT))
           END AS departure_estimated
    FROM texts
),
chosen_stops AS (
    SELECT train_id, train_instance_date, code, station, arrival_scheduled, departure_scheduled
    FROM (
        SELECT *, row_number() OVER (PARTITION BY train_id, train_instance_date, code
                                     ORDER BY poll_t DESC, array_position ASC) AS rn
        FROM elements
    ) WHERE rn = 1
),
numbered_stops AS (
    SELECT *, CAST(row_number() OVER (
               PARTITION BY train_id, train_instance_date
               ORDER BY arrival_scheduled ASC NULLS FIRST, departure_scheduled ASC NULLS FIRST,
                        code ASC) AS INTEGER) AS stop_number
    FROM chosen_stops
),
obs AS (
    SELECT e.*, n.stop_number
    FROM elements e
    JOIN numbered_stops n USING (train_id, train_instance_date, code)
),
fact AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
                   PARTITION BY train_id, train_instance_date, stop_number, poll_t
                   ORDER BY array_position) AS rn
        FROM obs
    ) WHERE rn = 1
),
reached AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
                   PARTITION BY train_id, train_instance_date, stop_number
                   ORDER BY arrival_scheduled ASC NULLS FIRST, poll_t DESC, array_position) AS rn
        FROM obs WHERE eta = 'ARR'
    ) WHERE rn = 1
),
series AS (
    SELECT train_id, train_instance_date, stop_number, code AS station_code,
           poll_t AS collected_at, arrival_eta, arrival_scheduled, departure_estimated,
           departure_scheduled, delay_minutes,
           lag(delay_minutes) OVER (PARTITION BY train_id, train_instance_date
                                    ORDER BY stop_number) AS previous_delay_minutes,
           CASE WHEN lag(delay_minutes) OVER (PARTITION BY train_id, train_instance_date
                                              ORDER BY stop_number) IS NULL
                THEN delay_minutes
                ELSE delay_minutes - lag(delay_minutes) OVER (PARTITION BY train_id, train_instance_date
                                                              ORDER BY stop_number) END
               AS delay_diff_minutes
    FROM (
        SELECT *, CAST(date_diff('second', arrival_scheduled, arrival_eta) AS DOUBLE) / 60.0
                  AS delay_minutes
        FROM reached
    )
),
train_endpoints AS (
    SELECT train_id, "from" AS from_loc, "to" AS to_loc FROM (
        SELECT *, row_number() OVER (PARTITION BY train_id
                                     ORDER BY poll_t DESC, "from" ASC NULLS FIRST,
                                              "to" ASC NULLS FIRST) AS rn
        FROM valid WHERE len(list_filter(times, lambda s: s.code IS NOT NULL)) > 0
    ) WHERE rn = 1
),
trip_last AS (
    SELECT s.*, t.from_loc AS departing_location, t.to_loc AS final_arrival_destination
    FROM (
        SELECT *, row_number() OVER (PARTITION BY train_id, train_instance_date
                                     ORDER BY stop_number DESC, arrival_eta DESC NULLS LAST) AS rn
        FROM series
    ) s LEFT JOIN train_endpoints t USING (train_id)
    WHERE s.rn = 1
),
trip_delay AS (
    SELECT * FROM trip_last WHERE delay_minutes IS NOT NULL
)
