-- The first five time-fact rows by natural key.
WITH {base}
SELECT train_id, train_instance_date, stop_number, poll_t AS collected_at, code, eta,
       arrival_eta, arrival_scheduled
FROM fact
ORDER BY train_id, train_instance_date, stop_number, poll_t
LIMIT 5
