-- Each position with the first of its trip's segments that is within a metre of the nearest.
WITH {base},
known AS (
    SELECT train_id, svc_date AS train_instance_date, poll_t, min({'y': lat, 'x': lng}) AS p
    FROM valid WHERE lat IS NOT NULL AND lng IS NOT NULL GROUP BY ALL
),
locations AS (
    SELECT s.station_code AS code, median(p.y) AS y, median(p.x) AS x
    FROM known k JOIN series s USING (train_id, train_instance_date)
    WHERE k.poll_t BETWEEN s.arrival_eta AND s.departure_estimated
    GROUP BY 1
),
segments AS (
    SELECT train_id, train_instance_date, stop_number AS n, code AS a, y AS ay, x AS ax,
           lead(code) OVER w AS b, lead(y) OVER w AS by_, lead(x) OVER w AS bx
    FROM numbered_stops JOIN locations USING (code)
    WINDOW w AS (PARTITION BY train_id, train_instance_date ORDER BY stop_number)
),
flat AS (
    SELECT k.train_id, k.train_instance_date, k.poll_t, n, a, b,
           (ax - p.x) * 111320 * cos(radians(p.y)) AS x0, (ay - p.y) * 111320 AS y0,
           (bx - ax) * 111320 * cos(radians(p.y)) AS dx, (by_ - ay) * 111320 AS dy
    FROM known k JOIN segments s ON s.train_id = k.train_id AND s.train_instance_date = k.train_instance_date
                                AND s.b IS NOT NULL
),
shares AS (
    SELECT *, CASE WHEN dx * dx + dy * dy > 0
                   THEN greatest(0, least(1, -(x0 * dx + y0 * dy) / (dx * dx + dy * dy))) ELSE 0 END AS share
    FROM flat
),
offs AS (SELECT *, sqrt((x0 + share * dx) ** 2 + (y0 + share * dy) ** 2) AS off FROM shares),
near AS (
    SELECT *, min(off) OVER (PARTITION BY train_id, train_instance_date, poll_t) AS least_off FROM offs
),
first AS (
    SELECT * FROM near WHERE off <= least_off + 1
    QUALIFY row_number() OVER (PARTITION BY train_id, train_instance_date, poll_t ORDER BY n) = 1
)
SELECT k.train_id, k.train_instance_date, k.poll_t AS collected_at, f.a AS from_code, f.b AS to_code,
       round(f.share, 4) AS share, CAST(round(f.off) AS BIGINT) AS off_m
FROM known k LEFT JOIN first f USING (train_id, train_instance_date, poll_t)
