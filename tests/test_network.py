"""Station network jobs against brute-force versions computed in plain Python from the
independent DuckDB statements' rows."""

from __future__ import annotations

import heapq
from collections import defaultdict

from railpulse import queries
from railpulse.operators.sqlfiles import duckdb_statement
from tests.compare import duck_rows


def _trip_stops(data_dir):
    cols, rows = duck_rows(data_dir, duckdb_statement("trip_stops"))
    return [dict(zip(cols, r)) for r in rows]


def _consecutive(stops):
    by_trip = defaultdict(dict)
    for s in stops:
        by_trip[(s["train_id"], s["train_instance_date"])][s["stop_number"]] = s
    for trip in by_trip.values():
        for k, a in trip.items():
            b = trip.get(k + 1)
            if b is not None:
                yield a, b


def test_missed_connections_match_all_pairs(spark, sf_medium):
    cols, rows = duck_rows(sf_medium, duckdb_statement("stop_delay_series"))
    series = [dict(zip(cols, r)) for r in rows]
    want = set()
    for a in series:
        if a["arrival_scheduled"] is None or a["arrival_eta"] is None:
            continue
        for b in series:
            if b["departure_scheduled"] is None or b["departure_estimated"] is None:
                continue
            if a["station_code"] != b["station_code"]:
                continue
            if (a["train_id"], a["train_instance_date"]) == (b["train_id"], b["train_instance_date"]):
                continue
            planned = (b["departure_scheduled"] - a["arrival_scheduled"]).total_seconds()
            if 300 <= planned <= 3600 and a["arrival_eta"] > b["departure_estimated"]:
                actual = (b["departure_estimated"] - a["arrival_eta"]).total_seconds() / 60.0
                want.add((a["station_code"], a["train_id"], a["train_instance_date"], b["train_id"],
                          b["train_instance_date"], planned / 60.0, round(actual, 9)))
    got = {
        (r.station_code, r.in_train_id, r.in_date, r.out_train_id, r.out_date,
         r.planned_transfer_min, round(r.actual_transfer_min, 9))
        for r in queries.missed_connections(spark, sf_medium).collect()
    }
    assert got == want and len(got) > 0
