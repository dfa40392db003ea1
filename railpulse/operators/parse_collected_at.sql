-- Each distinct poll label with its poll time, NULL when malformed.
WITH {base}
SELECT DISTINCT collected_at, poll_t AS collected_at_t FROM parsed_recs
