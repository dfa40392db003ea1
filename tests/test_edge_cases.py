"""Edge cases of the feed, on small made-up records: bad labels and dates, missing codes,
empty stop lists, half positions, unparsable times, mixed offsets, repeats and revisions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from railpulse.operators import marts
from railpulse.operators.observations import record_rejects
from railpulse.operators.star import star_schema
from tests.golden import SCHEMA


def _stop(code, arr_sched=None, arr_est=None, eta="10", dep=None, station=None):
    arrival = None if arr_sched is None else (arr_est, arr_sched)
    departure = None if dep is None else (dep, dep)
    return (station or f"Station {code}", code, arr_est or dep, arr_sched or dep, eta, "ok", 0,
            departure, arrival)


def _rec(train, label, stops, to="End", lat=None, lng=None, instance="2024-03-01"):
    return (train, label, instance, "Start", to, False, True, lat, lng, 10.0, 90.0, stops,
            f"trainfeed_{label}.json")


def _df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_rejects_bad_labels_dates_and_codes(spark):
    rows = [
        _rec("1", "2024-03-01_08", [_stop("A", dep="2024-03-01T08:00:00Z")]),
        _rec("2", "2024-03-01_08_00", [_stop("A", dep="2024-03-01T08:00:00Z")], instance="2024-3-1"),
        _rec("3", "2024-03-01_08_00", [_stop("A", dep="2024-03-01T08:00:00Z"),
                                       _stop(None, "2024-03-01T09:00:00Z", "2024-03-01T09:00:00Z"),
                                       _stop("C", "2024-03-01T10:00:00Z", "2024-03-01T10:00:00Z")]),
    ]
    got = sorted((r.train_id, r.array_position, r.reason) for r in record_rejects(_df(spark, rows)).collect())
    assert got == [("1", None, "bad_collected_at"), ("2", None, "bad_instance"), ("3", 2, "null_code")]
    stops = star_schema(_df(spark, rows)).stops
    assert sorted((r.code, r.stop_number) for r in stops.collect()) == [("A", 1), ("C", 2)]


def test_empty_stop_lists_and_half_positions(spark):
    rows = [
        _rec("1", "2024-03-01_08_00", [], lat=45.0, lng=-75.0),
        _rec("2", "2024-03-01_08_00", None),
        _rec("3", "2024-03-01_08_00", [_stop("A", dep="2024-03-01T08:00:00Z")], lat=45.0),
    ]
    batch = star_schema(_df(spark, rows))
    assert batch.observations.count() == 1
    assert batch.tables["train_position_fact"].count() == 0
    assert sorted(r.train_id for r in batch.tables["train_dim"].collect()) == ["3"]


def test_latest_endpoints_and_repeats(spark):
    stops = [_stop("A", dep="2024-03-01T08:00:00Z")]
    rows = [
        _rec("1", "2024-03-01_08_00", stops, to="Far"),
        _rec("1", "2024-03-01_08_05", stops, to="Near"),
        _rec("1", "2024-03-01_08_05", stops, to="Near"),
    ]
    batch = star_schema(_df(spark, rows))
    assert [(r.from_loc, r.to_loc) for r in batch.tables["train_dim"].collect()] == [("Start", "Near")]
    assert batch.tables["train_time_fact"].count() == 2


def test_mixed_offsets_order_and_bad_estimates(spark):
    rows = [
        _rec("1", "2024-03-01_16_00", [
            _stop("O", dep="2024-03-01T13:00:00Z", eta="ARR"),
            _stop("X", "2024-03-01T10:00:00-05:00", "x", eta="ARR"),
            _stop("Y", "2024-03-01T10:30:00-04:00", "2024-03-01T10:40:00-04:00", eta="ARR"),
        ]),
    ]
    batch = star_schema(_df(spark, rows))
    numbers = {r.code: r.stop_number for r in batch.stops.collect()}
    assert numbers == {"O": 1, "Y": 2, "X": 3}
    series = {r.station_code: r.delay_minutes
              for r in marts.stop_delay_series(marts.fact_rows(batch.observations)).collect()}
    assert series == {"O": None, "Y": 10.0, "X": None}


def test_latest_schedule_sets_the_order(spark):
    early = [_stop("O", dep="2024-03-01T08:00:00Z"),
             _stop("P", "2024-03-01T09:00:00Z", "2024-03-01T09:00:00Z"),
             _stop("Q", "2024-03-01T10:00:00Z", "2024-03-01T10:00:00Z")]
    late = [_stop("O", dep="2024-03-01T08:00:00Z"),
            _stop("P", "2024-03-01T11:00:00Z", "2024-03-01T11:00:00Z"),
            _stop("Q", "2024-03-01T10:00:00Z", "2024-03-01T10:00:00Z")]
    rows = [_rec("1", "2024-03-01_08_00", early), _rec("1", "2024-03-01_08_30", late)]
    batch = star_schema(_df(spark, rows))
    assert {r.code: r.stop_number for r in batch.stops.collect()} == {"O": 1, "Q": 2, "P": 3}
    fact = batch.tables["train_time_fact"]
    assert fact.where(F.col("code") == "P").select("stop_number").distinct().collect()[0][0] == 3
    assert fact.count() == 6


def test_station_listed_twice_shares_a_number(spark):
    stops = [_stop("A", dep="2024-03-01T08:00:00Z"),
             _stop("B", "2024-03-01T09:00:00Z", "2024-03-01T09:00:00Z"),
             _stop("A", "2024-03-01T10:00:00Z", "2024-03-01T10:00:00Z")]
    batch = star_schema(_df(spark, [_rec("1", "2024-03-01_08_00", stops)]))
    assert batch.observations.count() == 3
    assert batch.observations.select("stop_number").distinct().count() == 2
    fact = batch.tables["train_time_fact"].collect()
    assert len(fact) == 2
    first_a = [r for r in fact if r.code == "A"][0]
    assert first_a.departure_scheduled == dt.datetime(2024, 3, 1, 8, 0)


def test_whole_records_are_not_shuffled_to_number_their_stops(spark):
    """Made-up polls: one delivered twice, and one with two different records of the same trip."""
    stop = {"code": "AAAA", "station": "A", "eta": "ARR"}
    twice = _rec("1", "2024-03-01_08_00", [stop, {**stop, "eta": "5"}])
    other = _rec("1", "2024-03-01_08_01", [{**stop, "code": "BBBB"}])
    batch = star_schema(_df(spark, [twice, twice, other, _rec("1", "2024-03-01_08_01", [stop])]))
    assert batch.observations.count() == 4
    fact = batch.tables["train_time_fact"]
    assert sorted((r.collected_at.minute, r.code, r.eta) for r in fact.collect()) == [
        (0, "AAAA", "ARR"), (1, "AAAA", "ARR"), (1, "BBBB", "ARR"),
    ]
    # Only records of polls with several are exchanged: one aggregate, and the picks among them.
    plan = batch.valid.where("NOT shared_poll")._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "times" in line]
