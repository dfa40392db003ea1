-- Running trips that had no row up to the first poll of the feed at least 30 minutes later.
WITH {regional_base},
seen AS (
    SELECT train_id, svc_date, poll_t, bool_or(coalesce(departed, false) AND NOT coalesce(arrived, false)) AS running
    FROM parsed_recs
    WHERE poll_t IS NOT NULL AND svc_date IS NOT NULL
    GROUP BY ALL
),
following AS (
    SELECT *, lead(poll_t) OVER (PARTITION BY train_id, svc_date ORDER BY poll_t) AS back FROM seen
),
polls AS (SELECT DISTINCT poll_t AS warned_at FROM seen)
SELECT f.train_id, f.svc_date AS train_instance_date, f.poll_t AS silent_since, p.warned_at
FROM (SELECT *, poll_t + INTERVAL 30 MINUTE AS due FROM following WHERE running) f
ASOF JOIN polls p ON f.due <= p.warned_at
WHERE f.back IS NULL OR f.back > p.warned_at
