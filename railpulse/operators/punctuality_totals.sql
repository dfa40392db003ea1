-- Arrivals by every choice of route, weekday and hour (UTC).
WITH {regional_base},
arrivals AS (
    SELECT s.delay_minutes, t.departing_location AS a, t.final_arrival_destination AS b,
           dayname(s.train_instance_date) AS d, CAST(hour(s.arrival_scheduled) AS INTEGER) AS h
    FROM series s JOIN trip_last t USING (train_id, train_instance_date)
    WHERE s.delay_minutes IS NOT NULL
),
choices AS (
    SELECT r.v AS by_route, w.v AS by_weekday, o.v AS by_hour
    FROM (VALUES (true), (false)) r(v), (VALUES (true), (false)) w(v), (VALUES (true), (false)) o(v)
)
SELECT by_route, by_weekday, by_hour,
       CASE WHEN by_route THEN a END AS departing_location,
       CASE WHEN by_route THEN b END AS final_arrival_destination,
       CASE WHEN by_weekday THEN d END AS day_of_week,
       CASE WHEN by_hour THEN h END AS hour_utc,
       count(*) AS n_arrivals, count(*) FILTER (WHERE delay_minutes > 5) AS n_late, avg(delay_minutes) AS avg_delay
FROM arrivals, choices
GROUP BY 1, 2, 3, 4, 5, 6, 7
