-- Trips whose position repeated while both polls reported movement.
WITH {base},
p AS (
    SELECT DISTINCT train_id, svc_date AS train_instance_date, poll_t, lat, lng, speed
    FROM valid WHERE lat IS NOT NULL AND lng IS NOT NULL
),
m AS (
    SELECT *, lag(lat) OVER w AS p_lat, lag(lng) OVER w AS p_lng, lag(speed) OVER w AS p_speed
    FROM p WINDOW w AS (PARTITION BY train_id, train_instance_date ORDER BY poll_t)
)
SELECT train_id, train_instance_date,
       count(*) FILTER (WHERE lat = p_lat AND lng = p_lng AND speed > 0 AND p_speed > 0) AS n_stale,
       count(*) AS n_positions
FROM m GROUP BY ALL
HAVING count(*) FILTER (WHERE lat = p_lat AND lng = p_lng AND speed > 0 AND p_speed > 0) > 0
