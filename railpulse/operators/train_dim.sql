-- Each train with the endpoints of its latest valid record.
WITH {base}
SELECT train_id, from_loc, to_loc FROM train_endpoints
