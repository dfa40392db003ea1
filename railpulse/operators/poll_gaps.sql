-- Gaps longer than one minute between consecutive poll times.
WITH {base},
polls AS (SELECT DISTINCT poll_t FROM parsed_recs WHERE poll_t IS NOT NULL),
pairs AS (SELECT lag(poll_t) OVER (ORDER BY poll_t) AS gap_start, poll_t AS gap_end FROM polls)
SELECT gap_start, gap_end,
       CAST(floor(date_diff('second', gap_start, gap_end) / 60) - 1 AS BIGINT) AS missing_polls
FROM pairs
WHERE gap_start IS NOT NULL AND date_diff('second', gap_start, gap_end) > 60
