-- The ten segments with the highest mean delay gained.
WITH {base},
seg AS (
    SELECT lag(station_code) OVER (PARTITION BY train_id, train_instance_date
                                   ORDER BY stop_number) AS from_code,
           station_code AS to_code, delay_minutes, previous_delay_minutes, delay_diff_minutes
    FROM series
),
per AS (
    SELECT from_code, to_code, count(*) AS n_runs, avg(delay_diff_minutes) AS avg_gained
    FROM seg WHERE delay_minutes IS NOT NULL AND previous_delay_minutes IS NOT NULL
    GROUP BY from_code, to_code
)
SELECT CAST(row_number() OVER (ORDER BY avg_gained DESC, from_code, to_code) AS INTEGER) AS rank,
       from_code, to_code, n_runs, avg_gained
FROM per ORDER BY rank LIMIT 10
