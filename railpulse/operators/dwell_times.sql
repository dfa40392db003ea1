-- Estimated and scheduled dwell per station.
WITH {base},
d AS (
    SELECT station_code,
           CAST(date_diff('second', arrival_eta, departure_estimated) AS DOUBLE) / 60.0 AS dwell,
           CAST(date_diff('second', arrival_scheduled, departure_scheduled) AS DOUBLE) / 60.0 AS sdwell
    FROM series
    WHERE arrival_eta IS NOT NULL AND departure_estimated IS NOT NULL
      AND arrival_scheduled IS NOT NULL AND departure_scheduled IS NOT NULL
)
SELECT station_code, count(*) AS n_stops, avg(dwell) AS avg_dwell, max(dwell) AS max_dwell,
       avg(sdwell) AS avg_scheduled_dwell
FROM d GROUP BY station_code
