"""Surrogate keys of the star schema.

The keys are 64-bit xxHash values (seed 42, Spark's ``xxhash64``) made non-negative with
``abs``. They reproduce the warehouse's historic key values, so tables built here join with
tables built before. Parts are concatenated without a separator, as the historic keys were;
that makes train ``1`` stop 11 and train ``11`` stop 1 at one station share a route-stop
key, which is why every merge in this library uses the natural keys instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from railpulse.functions.time import utc_text


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trip_key(instance: Column | str, train_id: Column | str) -> Column:
    """``train_instance_id``: hash of the raw service-date text, then the train number."""
    return F.abs(F.xxhash64(_col(instance), _col(train_id)))


def route_stop_key(train_id: Column | str, stop_number: Column | str, code: Column | str) -> Column:
    """``train_stop_id``: hash of train number, stop number and code, concatenated."""
    return F.abs(
        F.xxhash64(
            F.concat(
                _col(train_id).cast("string"),
                _col(stop_number).cast("string"),
                _col(code).cast("string"),
            )
        )
    )


def record_key(
    train_instance_id: Column | str, stop_number: Column | str, poll_time: Column | str
) -> Column:
    """``train_stop_record_id``: hash of (hash of trip key and stop number) and the UTC poll time."""
    inner = F.abs(
        F.xxhash64(
            F.concat(_col(train_instance_id).cast("string"), _col(stop_number).cast("string"))
        )
    )
    return F.abs(F.xxhash64(F.concat(inner.cast("string"), utc_text(poll_time))))
