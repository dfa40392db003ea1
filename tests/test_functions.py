"""Parsing of the feed's texts and the surrogate keys."""

from __future__ import annotations

import datetime as dt

import xxhash
from pyspark.sql import functions as F

from railpulse.functions import (
    parse_instant,
    parse_poll_label,
    parse_service_date,
    record_key,
    route_stop_key,
    trip_key,
)
from railpulse.functions.delays import delay_change, minutes_between
from railpulse.operators.star import star_schema
from tests.golden import golden_records


def _one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).collect()[0].r


def test_poll_labels(spark):
    cases = {
        "2023-02-01_12_05": dt.datetime(2023, 2, 1, 12, 5),
        "2023-02-01_12_05_extra": dt.datetime(2023, 2, 1, 12, 5),
        "2023-02-01_8_5": None,
        "2023-02-01T16_51": None,
        "2023-02-30_12_00": None,
        "2023-02-01_24_00": None,
        "": None,
    }
    for text, want in cases.items():
        assert _one(spark, parse_poll_label("v"), text) == want, text


def test_instants(spark):
    cases = {
        "2023-02-01T08:01:01-05:00": dt.datetime(2023, 2, 1, 13, 1, 1),
        "2023-02-01T13:01:01Z": dt.datetime(2023, 2, 1, 13, 1, 1),
        "2023-02-01T18:31:01+05:30": dt.datetime(2023, 2, 1, 13, 1, 1),
        "": None,
        "--:--": None,
        "x": None,
        "2023-02-01 13:01:01Z": None,
        "2023-02-01T13:01:01-0500": None,
    }
    for text, want in cases.items():
        assert _one(spark, parse_instant("v"), text) == want, text


def test_service_dates(spark):
    assert _one(spark, parse_service_date("v"), "2023-01-31") == dt.date(2023, 1, 31)
    for bad in ["2023-1-31", "2023-02-30", "2023-01-31x", None]:
        assert _one(spark, parse_service_date("v"), bad) is None


def test_keys_are_pinned(spark):
    df = spark.createDataFrame([("2023-01-31", "1")], "instance string, train_id string")
    assert df.select(trip_key("instance", "train_id")).collect()[0][0] == 4018049403219285705
    both = spark.createDataFrame([("1", 11, "ABCD"), ("11", 1, "ABCD")], "t string, n int, c string")
    keys = [r[0] for r in both.select(route_stop_key("t", "n", "c")).collect()]
    assert keys == [8964057248104194545, 8964057248104194545]
    rec = spark.createDataFrame(
        [(4018049403219285705, 2, dt.datetime(2023, 2, 1, 12, 5))], "i long, n int, p timestamp"
    ).select(record_key("i", "n", "p")).collect()[0][0]
    assert rec > 0


def test_delay_arithmetic(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 3, 1, 9, 0), dt.datetime(2024, 3, 1, 9, 5, 30))], "s timestamp, e timestamp"
    )
    assert df.select(minutes_between("s", "e")).collect()[0][0] == 5.5
    assert df.select(minutes_between("e", "s")).collect()[0][0] == -5.5
    d = spark.createDataFrame([(4.0, None), (None, 4.0), (9.0, None)], "d double, p double")
    got = [r[0] for r in d.select(delay_change("d", "p")).collect()]
    assert got == [4.0, None, 9.0]
    assert d.select(F.lit(1)).count() == 3


def test_poll_labels_ignore_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Toronto")
        df = spark.createDataFrame([("2023-02-01_12_05",)], "v string")
        assert df.select(F.unix_seconds(parse_poll_label("v"))).collect()[0][0] == 1675253100
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_record_keys_equal_hashes_made_outside_spark(spark):
    def hashed(text, seed=42):
        return int.from_bytes(xxhash.xxh64(text.encode(), seed=seed).digest(), "big", signed=True)

    rows = star_schema(golden_records(spark)).tables["train_time_fact"].collect()
    assert len(rows) == 12
    for r in rows:
        trip = abs(hashed(r.train_id, hashed("2024-03-01") % 2**64))
        inner = abs(hashed(f"{trip}{r.stop_number}"))
        assert r.train_instance_id == trip
        assert r.train_stop_id == abs(hashed(f"{r.train_id}{r.stop_number}{r.code}"))
        assert r.train_stop_record_id == abs(hashed(f"{inner}{r.collected_at:%Y-%m-%d %H:%M:%S}"))
