"""Responses landed whole, and two feeds in one warehouse."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

from railpulse import queries
from railpulse.plans.collect import collect_payloads
from railpulse.session import scratch_path
from railpulse.sources.fields import landed_fields
from railpulse.sources.snapshots import read_table


def plain_fields(value, path: str, counts: Counter) -> Counter:
    kinds = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number"}
    if path:
        counts[path, kinds.get(type(value), "null")] += 1
    inner = value.items() if isinstance(value, dict) else [("[]", v) for v in value] if isinstance(value, list) else []
    for name, v in inner:
        plain_fields(v, path + name if name == "[]" else f"{path}.{name}".lstrip("."), counts)
    return counts


def test_landed_files_keep_unknown_and_oddly_typed_fields(spark):
    # Made up for the test: fields that the feed does not have, numbers as text, inner stamps and a NULL.
    body = {
        "7": {"lat": "45.1", "notice": "Züge fahren später", "train_id": 9, "collected_at": None, "times": [{"diffMin": "3"}, None]},
        "8": {"lat": 45.1, "speed": None, "crew": {"ids": [1, 2.5, [True]]}, "big": 12345678901234567890123},
    }
    rows = [("trainfeed_2024-03-01_09_10.json", json.dumps(body)), ("trainfeed_2024-03-01_09_11.json", '{"7": 5}')]
    df = spark.createDataFrame([(n, dt.datetime(2024, 3, 1), b) for n, b in rows], "file_name string, fetched_at timestamp, payload string")
    root = scratch_path(spark, "test-whole")
    collect_payloads(df, f"{root}/lake", f"{root}/quarantine")
    files = spark.read.text(f"{root}/lake/datafiles", wholetext=True).collect()
    landed = {r["train_id"]: r for r in json.loads(files[0].value)}
    assert len(files) == 1 and landed == {
        key: record | {"train_id": key, "collected_at": "2024-03-01_09_10"} for key, record in body.items()
    }
    assert [r.file_name for r in spark.read.parquet(f"{root}/quarantine").collect()] == [rows[1][0]]
    want = sum((plain_fields(r, "", Counter()) for r in landed.values()), Counter())
    assert {(r.field_path, r.json_type): r.n_values for r in landed_fields(spark, f"{root}/lake").collect()} == want


def test_fields_of_the_regional_feed(spark, sf_medium):
    want = {}
    for r in read_table(spark, sf_medium, "regional_payloads").collect():
        try:
            body = json.loads(r.payload)
        except ValueError:
            continue
        if isinstance(body, dict) and all(isinstance(v, dict) for v in body.values()):
            counts = Counter()
            for record in body.values():
                plain_fields(record | {"train_id": "", "collected_at": ""}, "", counts)
            want |= {(r.file_name, *k): n for k, n in counts.items()}
    got = {(r.file_name, r.field_path, r.json_type): r.n_values for r in queries.land_whole_records(spark, sf_medium).collect()}
    assert got == want and any("notice" in path for _, path, _ in want)
