-- Punctuality of trips by weekday of the service date.
WITH {base}
SELECT dayname(train_instance_date) AS day_of_week, count(*) AS n_trips,
       count(*) FILTER (WHERE delay_minutes > 5) AS n_late,
       CAST(count(*) FILTER (WHERE delay_minutes > 5) AS DOUBLE) / count(*) AS late_rate,
       avg(delay_minutes) AS avg_delay
FROM trip_delay GROUP BY 1
