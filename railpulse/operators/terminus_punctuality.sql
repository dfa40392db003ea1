-- Delay at the final stop of trips that reached it.
WITH {base},
last_stop AS (
    SELECT train_id, train_instance_date, max(stop_number) AS last_stop
    FROM numbered_stops GROUP BY ALL
)
SELECT s.train_id, s.train_instance_date, s.station_code AS terminus_code, s.delay_minutes,
       s.delay_minutes <= 5 AS on_time
FROM series s JOIN last_stop l USING (train_id, train_instance_date)
WHERE s.stop_number = l.last_stop AND s.delay_minutes IS NOT NULL
