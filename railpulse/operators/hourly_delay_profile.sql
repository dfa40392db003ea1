-- Arrival delay by UTC hour of the scheduled arrival.
WITH {base}
SELECT CAST(hour(arrival_scheduled) AS INTEGER) AS hour_utc, count(*) AS n_arrivals,
       avg(delay_minutes) AS avg_delay, count(*) FILTER (WHERE delay_minutes > 5) AS n_late,
       CAST(count(*) FILTER (WHERE delay_minutes > 5) AS DOUBLE) / count(*) AS late_rate
FROM series WHERE delay_minutes IS NOT NULL GROUP BY 1
