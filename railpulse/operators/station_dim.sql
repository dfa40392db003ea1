-- Each code with the name at its latest poll, smallest name on ties.
WITH {base}
SELECT code, station FROM (
    SELECT code, station, row_number() OVER (PARTITION BY code
                                             ORDER BY poll_t DESC, station ASC NULLS FIRST) AS rn
    FROM elements
) WHERE rn = 1
