-- Every distinct stop time text with the instant it denotes.
WITH s AS (
    SELECT u.s AS s FROM snapshot_records r, unnest(r.times) AS u(s)
),
t AS (
    SELECT DISTINCT text FROM (
        SELECT unnest([s.estimated, s.scheduled, s.arrival.estimated, s.arrival.scheduled,
                       s.departure.estimated, s.departure.scheduled]) AS text
        FROM s
    ) WHERE text IS NOT NULL
)
SELECT text,
       CASE WHEN regexp_full_match(text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}([+-]\d{2}:\d{2}|Z)')
            THEN try_strptime(substr(text, 1, 19), '%Y-%m-%dT%H:%M:%S')
                 - to_minutes(CAST(CASE WHEN substr(text, 20) = 'Z' THEN 0
                              ELSE (CASE WHEN substr(text, 20, 1) = '-' THEN -1 ELSE 1 END)
                                   * (CAST(substr(text, 21, 2) AS INTEGER) * 60
                                      + CAST(substr(text, 24, 2) AS INTEGER)) END AS BIGINT))
       END AS parsed
FROM t
