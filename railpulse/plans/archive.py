"""Archives landed snapshot files: loaded ones are moved away, and all records kept by poll date.

The archive by poll date keeps every record, also those that no load can use, with all columns unchanged.
Records that are equal in every column are stored once, with their number in ``n_copies``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.functions.time import parse_poll_label, parse_service_date
from railpulse.sources.files import move_files
from railpulse.sources.fs import qualified
from railpulse.sources.lake import archive_plan
from railpulse.sources.warehouse import Warehouse

LAYER, TABLE = "lake", "snapshot_archive"


def archive_records(wh: Warehouse, records: DataFrame) -> None:
    """Adds records to the archive, rewriting only the poll dates that they belong to.

    Archiving the same files again changes nothing: copies share their file, so the larger
    number of copies is the right one.
    """
    # The label starts with the UTC date, whatever the session time zone.
    day = F.when(
        parse_poll_label("collected_at").isNotNull(), parse_service_date(F.substring("collected_at", 1, 10))
    )
    columns = [*records.columns, "poll_date"]
    merged = records.withColumn("poll_date", day).groupBy(*columns).agg(F.count(F.lit(1)).alias("n_copies"))
    stored = wh.read(LAYER, TABLE)
    if stored is not None:
        dates = [r[0] for r in records.select(day.alias("poll_date")).distinct().collect()]
        touched = F.col("poll_date").isin([d for d in dates if d])
        if None in dates:
            touched = F.col("poll_date").isNull() | touched
        merged = (
            stored.where(touched).unionByName(merged).groupBy(*columns).agg(F.max("n_copies").alias("n_copies"))
        )
    wh.write(LAYER, TABLE, merged, whole=stored is None)


def archive_summary(wh: Warehouse) -> DataFrame:
    """Files, records, repeats left out and stops per poll date; unusable labels have no date."""
    return wh.read(LAYER, TABLE).groupBy("poll_date").agg(
        F.count_distinct("file_name").alias("n_files"),
        F.count(F.lit(1)).alias("n_records"),
        F.sum(F.col("n_copies") - 1).alias("n_repeats"),
        F.sum(F.when(F.col("times").isNull(), 0).otherwise(F.size("times"))).alias("n_stops"),
    )


def archive_consumed(listing: DataFrame, landing_root: str) -> DataFrame:
    """Moves the waiting snapshot files of a listing to the processed folder; returns the moves made.

    Take the listing before the batch is read: files that land later are not in it and keep waiting.
    """
    plan = archive_plan(listing)
    move_files(plan, qualified(listing.sparkSession, landing_root)).write.format("noop").mode("overwrite").save()
    return plan.select("object_id", "from_path", "to_path")
