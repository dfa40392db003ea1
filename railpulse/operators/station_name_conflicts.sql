-- Station codes reported under more than one name.
WITH {base},
names AS (
    SELECT p.poll_t, u.s.code AS code, u.s.station AS station
    FROM parsed_recs p, unnest(p.times) AS u(s)
    WHERE u.s.code IS NOT NULL AND u.s.station IS NOT NULL
),
latest AS (
    SELECT code, station FROM (
        SELECT code, station, row_number() OVER (PARTITION BY code
                                                 ORDER BY poll_t DESC, station ASC) AS rn
        FROM names WHERE poll_t IS NOT NULL
    ) WHERE rn = 1
),
per_code AS (
    SELECT code, count(DISTINCT station) AS n_names, list_sort(list(DISTINCT station)) AS names
    FROM names GROUP BY code HAVING count(DISTINCT station) > 1
)
SELECT p.code, p.n_names, p.names, l.station AS latest_name
FROM per_code p LEFT JOIN latest l USING (code)
