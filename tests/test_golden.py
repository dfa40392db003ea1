"""The whole path on the hand-computed case: star schema, marts and reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from railpulse.operators import marts, reports
from railpulse.operators.star import star_schema
from tests.golden import golden_records


def _series(spark):
    batch = star_schema(golden_records(spark))
    return batch, marts.stop_delay_series(marts.fact_rows(batch.observations))


def test_row_counts(spark):
    batch = star_schema(golden_records(spark))
    counts = {name: df.count() for name, df in batch.tables.items()}
    assert batch.observations.count() == 12
    assert counts == {
        "train_dim": 2,
        "station_dim": 3,
        "train_time_dim": 1,
        "route_stop_dim": 6,
        "train_position_fact": 6,
        "train_time_fact": 12,
    }
    day = batch.tables["train_time_dim"].collect()[0]
    assert (day.year, day.month, day.day, day.day_of_week) == ("2024", "03", "01", "Friday")


def test_stop_delay_series(spark):
    _, series = _series(spark)
    got = sorted(
        (r.train_id, r.stop_number, r.station_code, r.delay_minutes, r.previous_delay_minutes,
         r.delay_diff_minutes)
        for r in series.collect()
    )
    assert got == [
        ("10", 1, "A", None, None, None),
        ("10", 2, "B", 6.0, None, 6.0),
        ("10", 3, "C", -1.5, 6.0, -7.5),
        ("20", 1, "C", None, None, None),
        ("20", 2, "B", 12.0, None, 12.0),
    ]


def test_trip_mart_and_reports(spark):
    batch, series = _series(spark)
    trips = marts.trip_last_stop(series, batch.tables["train_dim"])
    got = {r.train_id: (r.arrival_eta, r.arrival_scheduled) for r in trips.collect()}
    assert got == {
        "10": (dt.datetime(2024, 3, 1, 9, 58, 30), dt.datetime(2024, 3, 1, 10, 0)),
        "20": (dt.datetime(2024, 3, 1, 10, 2), dt.datetime(2024, 3, 1, 9, 50)),
    }
    delays = marts.trip_delays(series, batch.tables["train_dim"])
    rate = reports.delay_rate(delays).collect()[0]
    assert (rate.n_trips, rate.n_late, rate.late_rate) == (2, 1, 0.5)
    ranked = [
        (r.rank, r.departing_location, r.avg_delay) for r in reports.worst_routes(delays).collect()
    ]
    assert ranked == [(1, "Gamma", 12.0), (2, "Alpha", -1.5)]
    per_station = {
        r.station_code: (r.n_arrivals, r.avg_delay, r.max_delay, r.station)
        for r in reports.station_delays(series, batch.tables["station_dim"]).collect()
    }
    assert per_station == {"B": (2, 9.0, 12.0, "Beta"), "C": (1, -1.5, -1.5, "Gamma")}


def test_position_fact_repeats_position_per_stop(spark):
    batch = star_schema(golden_records(spark))
    pos = batch.tables["train_position_fact"]
    assert pos.where(F.col("train_id") == "10").count() == 3
    assert pos.select("train_stop_record_id").distinct().count() == 6
