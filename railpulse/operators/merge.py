"""Keyed incremental merges of a batch into accumulated tables.

A merge is an upsert: rows of the batch replace accumulated rows with the same key and the
rest are inserted; nothing is deleted. Merging the same batch twice gives the same table.
The time fact additionally drops batch rows that are not newer than its high-water mark
(the latest poll time already loaded), unless late rows are wanted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.schemas import MERGE_KEYS, TRIP_KEY


def upsert(target: DataFrame | None, source: DataFrame, keys: list[str]) -> DataFrame:
    """Source rows win over target rows with the same key; other target rows stay.

    Both sides are shuffled once on the key (or the smaller one broadcast, as adaptive
    execution decides from measured sizes). Rows keyed by trip and more can only meet within a
    trip that both sides have, so those trips are broadcast and only their rows are shuffled.
    """
    if target is None:
        return source
    source = source.select(*target.columns) if set(target.columns) == set(source.columns) else source
    renewed = source.select(*keys)
    if not set(TRIP_KEY) < set(keys):
        return target.join(renewed.distinct(), keys, "left_anti").unionByName(source)
    shared = F.broadcast(touched_trips(target).join(touched_trips(source), TRIP_KEY, "left_semi"))
    apart = target.join(shared, TRIP_KEY, "left_anti")
    met = target.join(shared, TRIP_KEY, "left_semi")
    renewed = renewed.join(shared, TRIP_KEY, "left_semi").distinct()
    return apart.unionByName(met.join(renewed, keys, "left_anti")).unionByName(source)


def high_water_mark(fact: DataFrame | None) -> DataFrame:
    """One row with ``high_water``: the latest poll time in the time fact (NULL when empty)."""
    if fact is None:
        raise ValueError("no time fact to take a high-water mark from")
    return fact.agg(F.max("collected_at").alias("high_water"))


def above_high_water(batch: DataFrame, mark: DataFrame) -> DataFrame:
    """Batch rows strictly newer than the mark; all rows when the mark is NULL.

    The mark is a single row, so it is broadcast to the batch's tasks.
    """
    joined = batch.crossJoin(F.broadcast(mark.select("high_water")))
    keep = F.col("high_water").isNull() | (F.col("collected_at") > F.col("high_water"))
    return joined.where(keep).drop("high_water")


def late_rows(batch: DataFrame, mark: DataFrame) -> DataFrame:
    """Batch rows the high-water filter drops: poll time at or before the mark."""
    joined = batch.crossJoin(F.broadcast(mark.select("high_water")))
    return joined.where(F.col("collected_at") <= F.col("high_water")).drop("high_water")


def merge_time_fact(
    core: DataFrame | None, batch: DataFrame, late: str = "drop"
) -> DataFrame:
    """Merges a batch's time fact into the core one.

    ``late="drop"`` keeps only batch rows newer than the core's high-water mark; ``"merge"``
    loads late rows too. An empty core loads everything.
    """
    if core is None:
        return batch
    if late == "drop":
        batch = above_high_water(batch, high_water_mark(core))
    elif late != "merge":
        raise ValueError(f"late must be 'drop' or 'merge', not {late!r}")
    return upsert(core, batch, MERGE_KEYS["train_time_fact"])


def touched_trips(batch: DataFrame) -> DataFrame:
    """The distinct trips present in a batch."""
    return batch.select(*TRIP_KEY).distinct()


def replace_trips(target: DataFrame | None, recomputed: DataFrame, trips: DataFrame) -> DataFrame:
    """Replaces all target rows of the given trips with their recomputed rows."""
    if target is None:
        return recomputed
    kept = target.join(trips, TRIP_KEY, "left_anti")
    return kept.unionByName(recomputed.select(*target.columns))
