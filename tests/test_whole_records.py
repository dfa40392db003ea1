"""Whole snapshot records stay where they are read, and shared inputs are worked out once."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from railpulse.operators import observations
from railpulse.operators.merge import upsert
from railpulse.operators.network import fastest_paths
from railpulse.operators.restatements import trip_versions
from railpulse.plans.refresh import build_staging
from railpulse.session import checkpoint_root
from railpulse.sources.warehouse import laid_out
from tests.golden import POLLS, golden_records


@pytest.fixture()
def records(spark):
    path = f"{checkpoint_root(spark)}/test-records-{uuid.uuid4().hex}"
    golden_records(spark, POLLS).coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture()
def large_sides(spark):
    """Joins as they are planned for tables too large to be broadcast unasked."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def _counted(df):
    """The rows, and a counter of how often one of them was worked out."""
    seen = df.sparkSession.sparkContext.accumulator(0)

    def note(text):
        seen.add(1)
        return text

    return df.withColumn("code", F.udf(note)("code")), seen


def test_only_small_files_are_dealt_out(records, capsys, monkeypatch):
    assert "REPARTITION_BY_NUM" in _plan(observations.valid_records(records), capsys)
    monkeypatch.setattr(observations, "DEALT_BYTES", 100)
    assert "REPARTITION_BY_NUM" not in _plan(observations.valid_records(records), capsys)


def test_restatements_do_not_shuffle_whole_records(spark, records, large_sides, capsys):
    listing = records.select(
        F.concat(F.lit("datafiles/"), "file_name").alias("path"), F.lit("2023-02-02").cast("timestamp").alias("landed_at")
    ).distinct()
    _, until = trip_versions(records, listing)
    assert "SortMergeJoin" not in _plan(until, capsys)
    assert until.count() == records.count()


def test_fastest_paths_read_the_stops_once(records):
    stops = observations.trip_stops(observations.explode_stops(observations.valid_records(records)))
    n = stops.count()
    counted, seen = _counted(stops)
    assert fastest_paths(counted).count() > 0
    assert seen.value == n


def test_a_merge_shuffles_only_trips_that_both_sides_have(spark, large_sides, capsys):
    schema = "train_id string, train_instance_date string, stop_number int, eta string"
    keys = ["train_id", "train_instance_date", "stop_number"]
    core = spark.createDataFrame([("1", "d", 1, "old"), ("1", "d", 2, "old"), ("2", "d", 1, "old"), (None, "d", 1, "old")], schema)
    batch = spark.createDataFrame([("1", "d", 2, "new"), ("1", "d", 3, "new"), ("3", "d", 1, "new"), (None, "d", 1, "new")], schema)
    merged = upsert(core, batch, keys)
    assert "BroadcastHashJoin" in _plan(merged, capsys)
    got = sorted((r.train_id or "", r.stop_number, r.eta) for r in merged.collect())
    assert got == [
        ("", 1, "new"), ("", 1, "old"), ("1", 1, "old"), ("1", 2, "new"), ("1", 3, "new"), ("2", 1, "old"), ("3", 1, "new"),
    ]


def test_stored_rows_of_the_same_layout_are_not_dealt_out_again(spark, capsys):
    rows = spark.createDataFrame([("1", "d")], "train_id string, train_instance_date string")
    assert "Exchange" in _plan(laid_out(rows, "on_time_train_instance")[0], capsys)
    assert "Exchange" not in _plan(laid_out(rows, "on_time_train_instance", dealt=True)[0], capsys)


def test_a_batch_keeps_each_trips_polls_together(spark, records, monkeypatch):
    monkeypatch.setattr(observations, "DEALT_BYTES", 100)
    work = f"{checkpoint_root(spark)}/test-batch-{uuid.uuid4().hex}"
    build_staging(spark, records.orderBy("collected_at", F.desc("train_id")).coalesce(1), work)
    kept = [(r.train_id, r.collected_at) for r in spark.read.parquet(f"{work}/records").coalesce(1).collect()]
    assert len({t for t, _ in kept}) > 1 and kept == sorted(kept)
