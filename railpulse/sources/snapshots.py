"""Readers of landed snapshot records.

Snapshot records arrive either as a table (one row per train per landed file, with the
file's base name) or as the landed JSON files themselves: one JSON array per file, named
``trainfeed_<yyyy-MM-dd_HH_mm>.json``. Both are read with the declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railpulse.schemas import SNAPSHOT_RECORD


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_snapshot_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "snapshot_records")


def base_name(path_col) -> F.Column:
    """Text after the last ``/`` of a path."""
    return F.substring_index(path_col, "/", -1)


def read_snapshot_files(
    spark: SparkSession, paths: str | list[str], schema: StructType = SNAPSHOT_RECORD
) -> DataFrame:
    """Read landed snapshot files (JSON arrays) with a declared schema.

    Each array element becomes a row; ``file_name`` is the base name of its file, taken from
    the file metadata. Fields the schema lacks are ignored and missing ones are NULL; a
    malformed value makes that field NULL without dropping the row.
    """
    return (
        spark.read.schema(schema)
        .option("mode", "PERMISSIVE")
        .json(paths)
        .withColumn("file_name", base_name(F.col("_metadata.file_path")))
    )


def scan_waiting_files(spark: SparkSession, landing_root: str, listing: DataFrame | None = None) -> DataFrame:
    """The snapshot files waiting in the landing folder, read with the declared schema.

    One row per distinct record (a file's repeated rows count once), with ``n_stops`` (NULL
    when ``times`` is absent). With a ``listing`` of the folder's objects, only files the
    listing names as waiting ``*.json`` objects are kept.
    """
    records = read_snapshot_files(spark, f"{landing_root.rstrip('/')}/datafiles/*.json")
    if listing is not None:
        waiting = listing.where(
            F.col("path").startswith("datafiles/") & F.col("path").endswith(".json")
        ).select(base_name(F.col("path")).alias("file_name")).distinct()
        records = records.join(waiting, "file_name", "left_semi")
    return records.distinct().select(
        "file_name",
        "train_id",
        "collected_at",
        "instance",
        "from",
        "to",
        "arrived",
        "departed",
        "lat",
        "lng",
        F.when(F.col("times").isNotNull(), F.size("times")).cast("int").alias("n_stops"),
    )
