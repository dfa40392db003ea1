"""Keyed merges, the high-water rule and the resumable refresh, on the hand-computed case."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from railpulse.operators import marts
from railpulse.operators.merge import late_rows, high_water_mark, merge_time_fact, upsert
from railpulse.operators.star import star_schema
from railpulse.schemas import MERGE_KEYS
from tests.golden import POLLS, golden_records


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _fact(spark, polls):
    return star_schema(golden_records(spark, polls)).tables["train_time_fact"]


def test_upsert_source_wins_and_is_idempotent(spark):
    target = spark.createDataFrame([("1", "a"), ("2", "b")], "k string, v string")
    source = spark.createDataFrame([("2", "B"), ("3", "C")], "k string, v string")
    once = upsert(target, source, ["k"])
    assert _rows(once) == [("1", "a"), ("2", "B"), ("3", "C")]
    assert _rows(upsert(once, source, ["k"])) == _rows(once)


def test_two_batches_equal_one(spark):
    first, second = _fact(spark, POLLS[:2]), _fact(spark, POLLS[2:])
    merged = merge_time_fact(first, second, late="drop")
    keys = MERGE_KEYS["train_time_fact"]
    full = _fact(spark, POLLS)
    assert _rows(merged.select(*keys, "eta")) == _rows(full.select(*keys, "eta"))
    series = marts.stop_delay_series(merged).select("train_id", "stop_number", "delay_minutes")
    want = marts.stop_delay_series(full).select("train_id", "stop_number", "delay_minutes")
    assert _rows(series) == _rows(want)


def test_high_water_drops_late_rows(spark):
    newer, older = _fact(spark, POLLS[2:]), _fact(spark, POLLS[:2])
    mark = high_water_mark(newer).collect()[0].high_water
    assert late_rows(older, high_water_mark(newer)).count() == 6
    dropped = merge_time_fact(newer, older, late="drop")
    assert dropped.count() == 6 and dropped.agg(F.max("collected_at")).collect()[0][0] == mark
    assert merge_time_fact(newer, older, late="merge").count() == 12
    assert merge_time_fact(None, older, late="drop").count() == 6


def _counts(refresh):
    return {r.table_name: r.n_rows for r in refresh.table_counts().collect()}
