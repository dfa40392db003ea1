"""Delay arithmetic on parsed instants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds elapsed from ``start`` to ``end``, over 60; negative when ``end`` is earlier.

    NULL when either side is NULL. Seconds are counted exactly (microsecond difference
    truncated toward zero), so the result does not depend on the session time zone.
    """
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    seconds = F.when(micros >= 0, F.floor(micros / 1_000_000)).otherwise(
        F.ceil(micros / 1_000_000)
    )
    return seconds.cast("double") / F.lit(60.0)


def delay_minutes(arrival_eta: Column | str, arrival_scheduled: Column | str) -> Column:
    """Arrival delay in minutes: estimated minus scheduled arrival."""
    return minutes_between(arrival_scheduled, arrival_eta)


def delay_change(delay: Column | str, previous: Column | str) -> Column:
    """Delay gained since the previous reached stop; the delay itself when there is no previous."""
    d, p = _col(delay), _col(previous)
    return F.when(p.isNull(), d).otherwise(d - p)
