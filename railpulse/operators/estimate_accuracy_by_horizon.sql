-- Accuracy of arrival estimates by how far ahead they were made.
WITH {base},
truth AS (
    SELECT train_id, train_instance_date, stop_number, arrival_eta AS truth
    FROM series WHERE arrival_eta IS NOT NULL
),
preds AS (
    SELECT DISTINCT train_id, train_instance_date, stop_number, poll_t, arrival_eta AS estimate
    FROM obs WHERE eta IS DISTINCT FROM 'ARR' AND arrival_eta IS NOT NULL
),
j AS (
    SELECT CAST(date_diff('second', p.poll_t, t.truth) AS DOUBLE) / 60.0 AS horizon,
           CAST(date_diff('second', t.truth, p.estimate) AS DOUBLE) / 60.0 AS error
    FROM preds p JOIN truth t USING (train_id, train_instance_date, stop_number)
    WHERE p.poll_t <= t.truth
)
SELECT CASE WHEN horizon < 15 THEN '0-15' WHEN horizon < 30 THEN '15-30'
            WHEN horizon < 60 THEN '30-60' WHEN horizon < 120 THEN '60-120' ELSE '120+' END
           AS horizon_bucket,
       count(*) AS n_predictions, avg(error) AS mean_error_min, avg(abs(error)) AS mean_abs_error_min
FROM j GROUP BY 1
