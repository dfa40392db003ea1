-- Departure delay at each trip's first stop, per origin.
WITH {base},
o AS (
    SELECT station_code,
           CAST(date_diff('second', departure_scheduled, departure_estimated) AS DOUBLE) / 60.0 AS d
    FROM series
    WHERE stop_number = 1 AND departure_estimated IS NOT NULL AND departure_scheduled IS NOT NULL
)
SELECT station_code, count(*) AS n_departures, avg(d) AS avg_departure_delay,
       count(*) FILTER (WHERE d > 5) AS n_late,
       CAST(count(*) FILTER (WHERE d > 5) AS DOUBLE) / count(*) AS late_rate
FROM o GROUP BY station_code
