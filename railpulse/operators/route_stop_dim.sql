-- Distinct (train, station code, stop number) over all trips.
WITH {base}
SELECT DISTINCT train_id, code AS station_code, stop_number FROM numbered_stops
