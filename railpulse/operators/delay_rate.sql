-- Trips with a known delay, how many were late (> 5 minutes), and the share.
WITH {base}
SELECT count(*) AS n_trips, count(*) FILTER (WHERE delay_minutes > 5) AS n_late,
       CASE WHEN count(*) > 0
            THEN CAST(count(*) FILTER (WHERE delay_minutes > 5) AS DOUBLE) / count(*) END AS late_rate
FROM trip_delay
