-- Daily punctuality of trips.
WITH {base}
SELECT train_instance_date, count(*) AS n_trips,
       count(*) FILTER (WHERE delay_minutes > 5) AS n_late,
       CAST(count(*) FILTER (WHERE delay_minutes > 5) AS DOUBLE) / count(*) AS late_rate,
       avg(delay_minutes) AS avg_delay
FROM trip_delay GROUP BY train_instance_date
