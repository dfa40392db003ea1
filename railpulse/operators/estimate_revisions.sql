-- Polls, distinct estimates and first-estimate error for each reached stop.
WITH {base},
per_stop AS (
    SELECT train_id, train_instance_date, stop_number,
           count(DISTINCT poll_t) AS n_polls, count(DISTINCT arrival_eta) AS n_estimates
    FROM obs GROUP BY ALL
),
first_est AS (
    SELECT train_id, train_instance_date, stop_number, arrival_eta AS first FROM (
        SELECT *, row_number() OVER (PARTITION BY train_id, train_instance_date, stop_number
                                     ORDER BY poll_t, array_position) AS rn
        FROM obs
    ) WHERE rn = 1
)
SELECT s.train_id, s.train_instance_date, s.stop_number, p.n_polls, p.n_estimates,
       CAST(date_diff('second', s.arrival_eta, f.first) AS DOUBLE) / 60.0 AS first_estimate_error_min
FROM series s
LEFT JOIN per_stop p USING (train_id, train_instance_date, stop_number)
LEFT JOIN first_est f USING (train_id, train_instance_date, stop_number)
