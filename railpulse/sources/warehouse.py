"""Parquet storage of the staging, core and mart layers.

Every table is a folder ``<layer>/<table>/`` with one subfolder for each write, called
``version=<id>``, and a small file ``_LIVE`` that names the table's schema and which version
holds each of its partitions (or the whole table, if it has none). A write first completes a
new version and then replaces ``_LIVE`` in one rename, so a failed write leaves the table as it
was. A merge writes only the partitions that it touches. Old versions stay on disk.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from railpulse.functions.keys import record_key, route_stop_key, trip_key
from railpulse.sources.fs import filesystem, qualified
from railpulse.schemas import CLUSTER_COLUMNS, PARTITION_COLUMNS


def write_text(path: str, text: str) -> None:
    """Writes a small text file atomically (temporary name, then rename)."""
    fsys, p = filesystem(path)
    parent = p.rsplit("/", 1)[0]
    fsys.create_dir(parent, recursive=True)
    tmp = f"{parent}/.{uuid.uuid4().hex}.tmp"
    with fsys.open_output_stream(tmp) as out:
        out.write(text.encode("utf-8"))
    fsys.move(tmp, p)


def read_text(path: str) -> str | None:
    from pyarrow import fs as pafs

    fsys, p = filesystem(path)
    if fsys.get_file_info(p).type == pafs.FileType.NotFound:
        return None
    with fsys.open_input_stream(p) as inp:
        return inp.read().decode("utf-8")


def path_exists(path: str) -> bool:
    from pyarrow import fs as pafs

    fsys, p = filesystem(path)
    return fsys.get_file_info(p).type != pafs.FileType.NotFound


def folders(path: str) -> list[str]:
    """Names of the folders in a folder."""
    from pyarrow import fs as pafs

    fsys, p = filesystem(path)
    found = fsys.get_file_info(pafs.FileSelector(p, recursive=False))
    return sorted(i.base_name for i in found if i.type == pafs.FileType.Directory)


def surrogate_keys(name: str) -> dict[str, Column]:
    """The hash keys of a fact or the stop mart, from the other columns of its rows."""
    if name not in ("train_time_fact", "train_position_fact", "time_series_train"):
        return {}
    trip = trip_key(F.col("train_instance_date").cast("string"), "train_id")
    polled = "collected_at_t" if name == "train_position_fact" else "collected_at"
    keys = {"train_instance_id": trip, "train_stop_record_id": record_key(trip, "stop_number", polled)}
    if name != "train_position_fact":
        code = "code" if name == "train_time_fact" else "station_code"
        keys["train_stop_id"] = route_stop_key("train_id", "stop_number", code)
    return keys


def laid_out(df: DataFrame, name: str, dealt: bool = False) -> tuple[DataFrame, list[str]]:
    """The table's storage layout: its rows dealt out by partition and sorted by its clustering
    columns, so Parquet statistics let readers skip row groups.

    A partition larger than Spark's advisory size is split over several tasks and files. Hash keys
    hardly compress, so they are worked out again where the rows are written instead of being sent.
    Rows read from a stored table of the same layout are ``dealt`` out already and stay in place.
    """
    columns = df.columns
    keys = {k: v for k, v in surrogate_keys(name).items() if k in columns}
    df = df.drop(*keys)
    parts = PARTITION_COLUMNS.get(name, [])
    cluster = [c for c in CLUSTER_COLUMNS.get(name, []) if c in columns]
    if parts:
        df = (df if dealt else df.hint("rebalance", *parts)).sortWithinPartitions(*parts, *cluster)
    elif cluster:
        df = df.orderBy(*cluster)
    return df.withColumns(keys).select(*columns) if keys else df, parts


class Warehouse:
    """The three layers of modelled tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = qualified(spark, root).rstrip("/")

    def table_path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _live(self, layer: str, name: str) -> dict | None:
        text = read_text(f"{self.table_path(layer, name)}/_LIVE")
        return None if text is None else json.loads(text)

    def write(self, layer: str, name: str, df: DataFrame, whole: bool = True, dealt: bool = False) -> None:
        """Replaces the table, or without ``whole`` only the partitions that occur in ``df``.

        ``dealt`` says that the rows come straight from a stored table of the same layout.
        """
        live = None if whole else self._live(layer, name)
        version = f"version={uuid.uuid4().hex}"
        path = f"{self.table_path(layer, name)}/{version}"
        out, parts = laid_out(df, name, dealt)
        (out.write.partitionBy(*parts) if parts else out.write).parquet(path)
        written = [f for f in folders(path) if "=" in f] if parts else [""]
        versions = (live["versions"] if live else {}) | dict.fromkeys(written, version)
        pointer = {"schema": df.schema.jsonValue(), "versions": versions}
        write_text(f"{self.table_path(layer, name)}/_LIVE", json.dumps(pointer))

    def read(self, layer: str, name: str) -> DataFrame | None:
        """The table as last written, also if it has no rows; None if it never was."""
        live = self._live(layer, name)
        if live is None:
            return None
        schema = StructType.fromJson(live["schema"])
        base = self.table_path(layer, name)
        paths = [f"{base}/{version}/{part}".rstrip("/") for part, version in live["versions"].items()]
        if not paths:
            return self.spark.createDataFrame([], schema)
        # A new object, as add() changes the schema in place.
        stored = StructType([*schema.fields]).add("version", StringType())
        return self.spark.read.schema(stored).option("basePath", base).parquet(*paths).select(*schema.names)

    def write_staging(self, name: str, df: DataFrame) -> None:
        self.write("staging", name, df)

    def read_staging(self, name: str) -> DataFrame | None:
        return self.read("staging", name)

    def count_rows(self, layer: str, names: list[str]) -> DataFrame:
        """Row count per table as (table_name, n_rows); absent tables count 0."""
        rows = []
        for name in names:
            df = self.read(layer, name)
            part = (
                df.agg(F.count(F.lit(1)).alias("n_rows"))
                if df is not None
                else self.spark.range(1).select(F.lit(0).cast("bigint").alias("n_rows"))
            )
            rows.append(part.select(F.lit(name).alias("table_name"), "n_rows"))
        out = rows[0]
        for r in rows[1:]:
            out = out.unionByName(r)
        return out
