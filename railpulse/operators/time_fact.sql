-- One row per trip, stop number and poll; a repeated station keeps its lower array position.
WITH {base}
SELECT train_id, train_instance_date, stop_number, poll_t AS collected_at, code, arrived,
       departed, estimated, scheduled, eta, diff, diffMin, departure_estimated,
       departure_scheduled, arrival_eta, arrival_scheduled
FROM fact
