"""A hand-computed case: two trains, three stations, two polls on 2024-03-01 (all invented).

Train 10 runs Alpha (A) -> Beta (B) -> Gamma (C); train 20 runs Gamma -> Beta -> Alpha.
Origins have a departure and no arrival. Times are UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from railpulse.schemas import SNAPSHOT_RECORD

NAMES = {"A": "Alpha", "B": "Beta", "C": "Gamma"}
DAY = "2024-03-01"


def _t(hhmmss: str | None) -> str | None:
    return None if hhmmss is None else f"{DAY}T{hhmmss}Z"


def _stop(code, arr_sched, arr_est, eta, dep=None):
    arrival = None if arr_sched is None else (_t(arr_est), _t(arr_sched))
    departure = None if dep is None else (_t(dep), _t(dep))
    sched = arr_sched or dep
    est = arr_est or dep
    return (NAMES[code], code, _t(est), _t(sched), eta, "ok", 0, departure, arrival)


# (poll label, train, has position, stops)
POLLS = [
    ("2024-03-01_09_10", "10", True, [
        _stop("A", None, None, "ARR", dep="08:00:00"),
        _stop("B", "09:00:00", "09:05:30", "ARR", dep="09:02:00"),
        _stop("C", "10:00:00", "10:07:00", "57"),
    ]),
    ("2024-03-01_09_10", "20", False, [
        _stop("C", None, None, "20", dep="09:30:00"),
        _stop("B", "09:50:00", "09:50:00", "40", dep="09:52:00"),
        _stop("A", "11:00:00", "11:00:00", "110"),
    ]),
    ("2024-03-01_10_05", "10", False, [
        _stop("A", None, None, "ARR", dep="08:00:00"),
        _stop("B", "09:00:00", "09:06:00", "ARR", dep="09:02:00"),
        _stop("C", "10:00:00", "09:58:30", "ARR"),
    ]),
    ("2024-03-01_10_05", "20", True, [
        _stop("C", None, None, "ARR", dep="09:30:00"),
        _stop("B", "09:50:00", "10:02:00", "ARR", dep="09:52:00"),
        _stop("A", "11:00:00", "11:10:00", "65"),
    ]),
]

SCHEMA = StructType(SNAPSHOT_RECORD.fields + [StructField("file_name", StringType())])


def golden_records(spark: SparkSession, polls=None) -> DataFrame:
    rows = []
    for label, train, has_pos, stops in polls or POLLS:
        endpoints = ("Alpha", "Gamma") if train == "10" else ("Gamma", "Alpha")
        pos = (45.0, -75.0, 80.0, 90.0) if has_pos else (None, None, None, None)
        rows.append(
            (train, label, DAY, endpoints[0], endpoints[1], False, True, *pos, stops,
             f"trainfeed_{label}.json")
        )
    return spark.createDataFrame(rows, SCHEMA)
