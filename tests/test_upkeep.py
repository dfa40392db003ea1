"""Upkeep of the stored tables: archive, audit, integrity checks and filled outages."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from railpulse.operators.star import star_schema
from railpulse.plans.archive import LAYER, TABLE, archive_records, archive_summary
from railpulse.plans.backfill import backfilled_delays, missing_records, quarantine
from railpulse.session import scratch_path
from railpulse.sources.warehouse import Warehouse
from tests.golden import POLLS, golden_records


@pytest.fixture()
def wh(spark):
    return Warehouse(spark, scratch_path(spark, "test-upkeep"))


def _rows(df):
    return sorted(map(str, df.collect()))


def test_archiving_again_changes_nothing(spark, wh):
    records = golden_records(spark)
    unusable = records.withColumn("collected_at", F.lit("soon")).withColumn("file_name", F.lit("x.json"))
    records = records.unionByName(records.limit(1)).unionByName(unusable)
    archive_records(wh, records)
    summary = _rows(archive_summary(wh))
    archive_records(wh, records)
    assert _rows(archive_summary(wh)) == summary
    assert _rows(wh.read(LAYER, TABLE).select(*records.columns)) == _rows(records.distinct())
    assert {(r.poll_date is None, r.n_records, r.n_repeats) for r in archive_summary(wh).collect()} == {
        (False, 4, 1),
        (True, 4, 0),
    }


def test_filling_an_outage_equals_having_polled(spark):
    """The second poll is missing and comes from a response; the first one's response is ignored."""
    everything = golden_records(spark)
    landed = golden_records(spark, POLLS[:2])
    bodies: dict[str, dict] = {}
    for r in everything.collect():
        row = r.asDict(recursive=True)
        name = row.pop("file_name")
        row.pop("collected_at")
        bodies.setdefault(name, {})[row.pop("train_id")] = row
    good = [(name, json.dumps(body)) for name, body in bodies.items()]
    # Made up: a body cut off part-way and a file name without a poll minute.
    broken = [("trainfeed_2024-03-01_11_00.json", '{"10": {'), ("trainfeed_noon.json", good[0][1])]
    responses = spark.createDataFrame(good + broken, "file_name string, payload string")
    added = missing_records(landed, responses, "trainfeed")
    assert _rows(landed.unionByName(added)) == _rows(everything)
    assert missing_records(everything, responses, "trainfeed").count() == 0
    delays = backfilled_delays(landed, added)
    assert _rows(delays.drop("backfilled")) == _rows(
        backfilled_delays(everything, added.where("false")).drop("backfilled")
    )
    assert delays.where("backfilled").count() == delays.where("date_format(collected_at, 'HH') = '10'").count() > 0
    reasons = {r.file_name: r.reason for r in quarantine(responses, "trainfeed").collect()}
    assert reasons == {broken[0][0]: "not_json", broken[1][0]: "bad_label"}
