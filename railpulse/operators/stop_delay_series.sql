-- Delay at each reached stop, previous reached stop's delay and delay gained.
WITH {base}
SELECT train_id, train_instance_date, stop_number, station_code, collected_at, arrival_eta,
       arrival_scheduled, departure_estimated, departure_scheduled, delay_minutes,
       previous_delay_minutes, delay_diff_minutes
FROM series
