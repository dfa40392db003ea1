-- Trips that left the feed, at least an hour before its last poll, without arriving.
WITH {base},
last_poll AS (
    SELECT train_id, train_instance_date, max(poll_t) AS last_seen FROM obs GROUP BY ALL
),
at_last AS (
    SELECT o.train_id, o.train_instance_date, l.last_seen,
           max(CASE WHEN coalesce(o.arrived, false) THEN 1 ELSE 0 END) AS any_arrived,
           max(CASE WHEN o.eta = 'ARR' THEN o.stop_number END) AS last_reached_stop
    FROM obs o JOIN last_poll l ON o.train_id = l.train_id
         AND o.train_instance_date = l.train_instance_date AND o.poll_t = l.last_seen
    GROUP BY ALL
),
n AS (
    SELECT train_id, train_instance_date, CAST(count(DISTINCT stop_number) AS INTEGER) AS n_stops
    FROM numbered_stops GROUP BY ALL
)
SELECT a.train_id, a.train_instance_date, a.last_seen,
       CAST(a.last_reached_stop AS INTEGER) AS last_reached_stop, n.n_stops
FROM at_last a LEFT JOIN n USING (train_id, train_instance_date)
WHERE a.any_arrived = 0
  AND a.last_seen <= (SELECT max(poll_t) FROM parsed_recs) - INTERVAL 60 MINUTE
