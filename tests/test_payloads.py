"""Validation and normalisation of raw feed responses."""

from __future__ import annotations

import datetime as dt

from railpulse.sources import payloads

# Made-up response bodies for the test, including broken ones.
GOOD = '  {"7": {"from": "A", "to": "B", "instance": "2024-03-01", "times": [{"code": "X"}]}, "8": {"train_id": "9", "notice": "text"}}\n'
BODIES = {
    "trainfeed_2024-03-01_09_10.json": GOOD,
    "trainfeed_2024-03-01_09_11.json": "",
    "trainfeed_2024-03-01_09_12.json": "   \n",
    "trainfeed_2024-03-01_09_13.json": "<html><body>503</body></html>",
    "trainfeed_2024-03-01_09_14.json": '{"7": {"from": "A"',
    "trainfeed_2024-03-01_09_15.json": '{"7": 5}',
    "trainfeed_2024-03-01_9_16.json": "{}",
}


def _df(spark):
    when = dt.datetime(2024, 3, 1, 9, 10, 1)
    return spark.createDataFrame(
        [(name, when, body) for name, body in BODIES.items()],
        "file_name string, fetched_at timestamp, payload string",
    )


def test_rejects_with_reasons(spark):
    got = {r.file_name: (r.reason, r.n_chars) for r in payloads.payload_rejects(_df(spark)).collect()}
    assert got == {
        "trainfeed_2024-03-01_09_11.json": ("empty", 0),
        "trainfeed_2024-03-01_09_12.json": ("empty", 4),
        "trainfeed_2024-03-01_09_13.json": ("not_json", 29),
        "trainfeed_2024-03-01_09_14.json": ("not_json", 18),
        "trainfeed_2024-03-01_09_15.json": ("not_json", 8),
    }


def test_normalize_one_record_per_key(spark):
    rows = {r.train_id: r for r in payloads.normalized_summary(_df(spark)).collect()}
    assert set(rows) == {"7", "8"}
    assert rows["7"].n_stops == 1 and rows["7"].to == "B"
    assert rows["8"].n_stops is None and rows["8"].instance is None


def test_stamp_and_reshape(spark):
    stamped = {r.file_name: r for r in payloads.stamp(_df(spark)).collect()}
    assert stamped["trainfeed_2024-03-01_09_10.json"].collected_at_t == dt.datetime(2024, 3, 1, 9, 10)
    assert stamped["trainfeed_2024-03-01_9_16.json"].collected_at_t is None
    shaped = {r.file_name: r for r in payloads.reshape(_df(spark)).collect()}
    assert shaped["trainfeed_2024-03-01_9_16.json"].n_records == 0
    assert shaped["trainfeed_2024-03-01_09_10.json"].n_records == 2
    assert shaped["trainfeed_2024-03-01_09_13.json"].status == "rejected"
    assert '"train_id":"8"' in shaped["trainfeed_2024-03-01_09_10.json"].content


def test_only_one_complete_object_is_accepted(spark):
    """Bodies made up for the test: each is an object with something wrong around or in it."""
    good = '{"7": {"from": "A", "to": "B"}}'
    bodies = [f" {good}\n", f"{good} and more }}", f"{good} {good}", f"{good}, {good}", good.replace('"', "'")]
    when = dt.datetime(2024, 3, 1)
    df = spark.createDataFrame(
        [(f"f{i}", when, body) for i, body in enumerate(bodies)],
        "file_name string, fetched_at timestamp, payload string",
    )
    reasons = {r.file_name: r.reason for r in payloads.parse_payloads(df).collect()}
    assert reasons == {"f0": None} | dict.fromkeys(["f1", "f2", "f3", "f4"], "not_json")
