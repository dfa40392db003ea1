"""Stored tables: failed writes, empty batches, large dates and rejects."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from railpulse.plans.refresh import load_staging, merge_core, rebuild_marts, update_marts
from railpulse.session import checkpoint_root
from railpulse.sources.warehouse import Warehouse
from tests.golden import POLLS, golden_records


@pytest.fixture()
def root(spark):
    return f"{checkpoint_root(spark)}/test-storage-{uuid.uuid4().hex}"


def _rows(df):
    return sorted(map(str, df.collect()))


def test_a_failed_write_leaves_the_table(spark, root):
    wh = Warehouse(spark, root)
    wh.write("core", "train_dim", spark.range(3).withColumnRenamed("id", "train_id"))
    broken = wh.read("core", "train_dim").select(F.raise_error(F.lit("stop")).cast("long").alias("train_id"))
    with pytest.raises(Exception, match="stop"):
        wh.write("core", "train_dim", broken)
    assert wh.read("core", "train_dim").count() == 3


def test_batches_without_positions_or_rows(spark, root):
    wh = Warehouse(spark, root)
    still = golden_records(spark, POLLS[:2]).withColumn("lat", F.lit(None).cast("double"))
    for i, records in enumerate([still.where("false"), still, golden_records(spark, POLLS), still.where("false")]):
        load_staging(wh, records, f"{root}/work-{i}")
        merge_core(wh, late="merge")
        update_marts(wh)
    counts = {r.table_name: r.n_rows for r in wh.count_rows("core", ["train_position_fact", "train_time_fact"]).collect()}
    assert counts == {"train_position_fact": 6, "train_time_fact": 12}
    marts = {n: _rows(wh.read("marts", n)) for n in ("time_series_train", "on_time_train_instance")}
    rebuild_marts(wh)
    assert {n: _rows(wh.read("marts", n)) for n in marts} == marts


def test_a_large_date_is_split_over_files(spark, root):
    rows = spark.range(0, 200_000, 1, 8).select(
        F.sha2(F.col("id").cast("string"), 256).alias("train_id"),
        F.lit("2024-03-01").cast("date").alias("train_instance_date"),
    )
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        wh = Warehouse(spark, root)
        wh.write("core", "train_time_fact", rows)
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    stored = wh.read("core", "train_time_fact").withColumn("file", F.input_file_name())
    assert stored.select("file").distinct().count() > 1
    in_order = stored.withColumn("at", F.monotonically_increasing_id()).groupBy("file").agg(
        F.array_sort(F.collect_list(F.struct("at", "train_id"))).alias("rows")
    )
    assert in_order.where("rows.train_id <> array_sort(rows.train_id)").count() == 0


def test_polls_of_a_stop_follow_each_other(spark, root):
    rows = spark.range(0, 400, 1, 4).select(
        F.lit("7").alias("train_id"),
        F.lit("2024-03-01").cast("date").alias("train_instance_date"),
        (F.col("id") % 10).cast("int").alias("stop_number"),
        F.timestamp_seconds(F.col("id") * 60).alias("collected_at"),
    )
    wh = Warehouse(spark, root)
    wh.write("core", "train_time_fact", rows)
    stored = wh.read("core", "train_time_fact").withColumn("file", F.input_file_name())
    order = F.struct("stop_number", "collected_at").alias("key")
    in_order = stored.select("file", F.monotonically_increasing_id().alias("at"), order).groupBy("file").agg(
        F.array_sort(F.collect_list(F.struct("at", "key"))).alias("rows")
    )
    assert in_order.where("rows.key <> array_sort(rows.key)").count() == 0


def _on(records, day, train=None):
    """The made-up records moved to another date (and to one train only)."""
    moved = records.withColumns(
        {"instance": F.lit(day), "collected_at": F.concat(F.lit(day), F.substring("collected_at", 11, 6))}
    )
    return moved.where(F.col("train_id") == train) if train else moved


def test_trip_mart_keeps_files_of_dates_without_changes(spark, root):
    wh = Warehouse(spark, root)
    records = golden_records(spark)
    elsewhere = F.when(F.col("train_id") == "20", "Delta").otherwise(F.col("to"))
    batches = [
        _on(records, "2024-03-01", "10").unionByName(_on(records, "2024-03-02", "20")),
        _on(records, "2024-03-03", "10"),
        _on(records, "2024-03-04", "20").withColumn("to", elsewhere),
    ]
    versions = []
    for i, batch in enumerate(batches):
        load_staging(wh, batch, f"{root}/work-{i}")
        merge_core(wh, late="merge")
        update_marts(wh)
        versions.append(wh._live("marts", "on_time_train_instance")["versions"])
    first, second, third = ({k[-2:]: v for k, v in live.items()} for live in versions)
    assert second == first | {"03": second["03"]}
    # Train 20 ends elsewhere from now on, so its older date is renewed and no date of train 10.
    assert {day for day in second if third[day] != second[day]} == {"02"} and set(third) == {"01", "02", "03", "04"}
    ends = {(r.train_id, r.final_arrival_destination) for r in wh.read("marts", "on_time_train_instance").collect()}
    assert ends == {("10", "Gamma"), ("20", "Delta")}


def test_merged_dimensions(spark, root):
    wh = Warehouse(spark, root)
    second = _on(golden_records(spark), "2024-02-29", "10")
    renamed = F.transform("times", lambda s: s.withField("station", F.concat(s["station"], F.lit(" Central"))))
    second = second.withColumn("times", F.slice(renamed, 1, 2))
    for i, batch in enumerate([golden_records(spark), second]):
        load_staging(wh, batch, f"{root}/work-{i}")
        merge_core(wh, late="merge")
    stations = {tuple(r) for r in wh.read("core", "station_dim").select("code", "station").collect()}
    assert stations == {("A", "Alpha Central"), ("B", "Beta Central"), ("C", "Gamma")}
    days = [tuple(map(str, r)) for r in wh.read("core", "train_time_dim").orderBy("train_instance_date").collect()]
    assert days == [
        ("2024-02-29", "2024", "02", "29", "Thursday"),
        ("2024-03-01", "2024", "03", "01", "Friday"),
    ]
