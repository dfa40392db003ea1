-- Each trip's furthest reached stop with its train's endpoints.
WITH {base}
SELECT train_id, train_instance_date, stop_number, arrival_eta, arrival_scheduled,
       departure_estimated, departure_scheduled, departing_location, final_arrival_destination
FROM trip_last
