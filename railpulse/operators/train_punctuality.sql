-- Punctuality of each train number over its trips.
WITH {base}
SELECT train_id, count(*) AS n_trips, count(*) FILTER (WHERE delay_minutes > 5) AS n_late,
       CAST(count(*) FILTER (WHERE delay_minutes > 5) AS DOUBLE) / count(*) AS late_rate,
       avg(delay_minutes) AS avg_delay, max(delay_minutes) AS max_delay
FROM trip_delay GROUP BY train_id
