-- Scheduled and actual end-to-end time of trips seen leaving and reaching their last stop.
WITH {base},
last_stop AS (
    SELECT train_id, train_instance_date, max(stop_number) AS last_stop
    FROM numbered_stops GROUP BY ALL
),
f AS (
    SELECT * FROM series WHERE stop_number = 1
      AND departure_estimated IS NOT NULL AND departure_scheduled IS NOT NULL
),
l AS (
    SELECT s.* FROM series s JOIN last_stop USING (train_id, train_instance_date)
    WHERE s.stop_number = last_stop.last_stop
      AND arrival_eta IS NOT NULL AND arrival_scheduled IS NOT NULL
)
SELECT f.train_id, f.train_instance_date,
       CAST(date_diff('second', f.departure_scheduled, l.arrival_scheduled) AS DOUBLE) / 60.0
           AS scheduled_minutes,
       CAST(date_diff('second', f.departure_estimated, l.arrival_eta) AS DOUBLE) / 60.0
           AS actual_minutes,
       CAST(date_diff('second', f.departure_estimated, l.arrival_eta) AS DOUBLE) / 60.0
       - CAST(date_diff('second', f.departure_scheduled, l.arrival_scheduled) AS DOUBLE) / 60.0
           AS lost_minutes
FROM f JOIN l USING (train_id, train_instance_date)
