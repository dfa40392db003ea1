-- Delay gained per segment between consecutive reached stops.
WITH {base},
seg AS (
    SELECT lag(station_code) OVER (PARTITION BY train_id, train_instance_date
                                   ORDER BY stop_number) AS from_code,
           station_code AS to_code, delay_minutes, previous_delay_minutes, delay_diff_minutes
    FROM series
)
SELECT from_code, to_code, count(*) AS n_runs, avg(delay_diff_minutes) AS avg_gained,
       max(delay_diff_minutes) AS max_gained
FROM seg WHERE delay_minutes IS NOT NULL AND previous_delay_minutes IS NOT NULL
GROUP BY from_code, to_code
