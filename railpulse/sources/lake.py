"""The landing folder: which snapshot files wait to be loaded, how late they landed, and how
consumed files are archived.

The folder's listing is a table of objects (``object_id``, ``path``, ``landed_at``,
``size_bytes``, ``md5_hash``) with paths ``datafiles/<name>`` while waiting and
``processed/<name>`` once loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.functions.time import POLL_LABEL_REGEX, utc_minute

WAITING_PREFIX = "datafiles/"
PROCESSED_PREFIX = "processed/"
LATE_SECONDS = 3600


def file_base_name(path: F.Column | str) -> F.Column:
    p = F.col(path) if isinstance(path, str) else path
    return F.substring_index(p, "/", -1)


def file_poll_time(file_name: F.Column | str) -> F.Column:
    """Poll minute of a ``trainfeed_<yyyy-MM-dd_HH_mm>.json`` name; NULL when malformed."""
    f = F.col(file_name) if isinstance(file_name, str) else file_name
    label = F.regexp_extract(f, r"trainfeed_(.*)\.json$", 1)
    return F.when(label.rlike(POLL_LABEL_REGEX), utc_minute(label))


def is_waiting_snapshot(path: F.Column | str) -> F.Column:
    """A waiting snapshot file: under the landing folder and named ``*.json``."""
    p = F.col(path) if isinstance(path, str) else path
    return p.startswith(WAITING_PREFIX) & p.endswith(".json")


def lag_seconds(landed_at: str, poll: str) -> F.Column:
    return (F.unix_micros(F.col(landed_at)) - F.unix_micros(F.col(poll))) / F.lit(1_000_000.0)


def new_lake_files(listing: DataFrame) -> DataFrame:
    """Snapshot files waiting to be loaded, with their poll time and whether they landed late.

    Folder markers, temporary and partial uploads and other objects are left out.
    """
    waiting = listing.where(is_waiting_snapshot("path"))
    return waiting.select(
        "object_id",
        file_base_name("path").alias("file_name"),
        "landed_at",
        file_poll_time(file_base_name("path")).alias("collected_at_t"),
    ).withColumn("late", lag_seconds("landed_at", "collected_at_t") > LATE_SECONDS)


def landing_lag(listing: DataFrame) -> DataFrame:
    """Seconds from poll to landing for every snapshot object in either folder."""
    snaps = listing.where(F.col("path").endswith(".json") & F.col("path").contains("trainfeed_"))
    with_poll = snaps.select(
        "object_id",
        "landed_at",
        file_base_name("path").alias("file_name"),
    ).withColumn("collected_at_t", file_poll_time("file_name"))
    return with_poll.select(
        "object_id",
        "file_name",
        "collected_at_t",
        lag_seconds("landed_at", "collected_at_t").alias("lag_seconds"),
    ).withColumn("late", F.col("lag_seconds") > LATE_SECONDS)


def first_landings(listing: DataFrame) -> DataFrame:
    """Earliest landing time of each base name, over both folders."""
    return listing.groupBy(file_base_name("path").alias("file_name")).agg(
        F.min("landed_at").alias("first_landed_at")
    )


def archive_plan(listing: DataFrame) -> DataFrame:
    """Moves of consumed snapshot files from the landing folder to the processed folder.

    One row per waiting ``*.json`` object. When several objects share a base name they share
    a destination; ``keep`` marks the one landed last, whose content the processed folder
    keeps (the others are only removed from the landing folder).
    """
    waiting = listing.where(is_waiting_snapshot("path")).select(
        "object_id",
        F.col("path").alias("from_path"),
        F.concat(F.lit(PROCESSED_PREFIX), file_base_name("path")).alias("to_path"),
        "landed_at",
    )
    latest = Window.partitionBy("to_path").orderBy(F.col("landed_at").desc(), F.col("object_id").desc())
    return waiting.withColumn("keep", F.row_number().over(latest) == 1)
