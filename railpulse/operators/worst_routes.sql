-- The ten routes with the highest mean trip delay.
WITH {base},
routes AS (
    SELECT departing_location, final_arrival_destination, count(*) AS n_trips,
           avg(delay_minutes) AS avg_delay,
           count(*) FILTER (WHERE delay_minutes > 5) AS n_late,
           CAST(count(*) FILTER (WHERE delay_minutes > 5) AS DOUBLE) / count(*) AS late_rate
    FROM trip_delay GROUP BY departing_location, final_arrival_destination
)
SELECT CAST(row_number() OVER (ORDER BY avg_delay DESC, departing_location ASC NULLS FIRST,
                                        final_arrival_destination ASC NULLS FIRST) AS INTEGER) AS rank,
       departing_location, final_arrival_destination, n_trips, avg_delay, n_late, late_rate
FROM routes
ORDER BY rank
LIMIT 10
