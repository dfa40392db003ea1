"""Which fields the landed files hold, and with which types.

The feed may add a field or send a number as text without notice. Landed records keep all of it, so
comparing these counts between files shows the change.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.sources.fs import qualified
from railpulse.sources.lake import WAITING_PREFIX
from railpulse.sources.snapshots import base_name
from railpulse.sources.warehouse import path_exists

FIELDS = "file_name string, field_path string, json_type string, n_values long"
JSON_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number", type(None): "null"}


def values_inside(record: dict) -> Iterator[tuple[str, str]]:
    """(path, JSON type) of every value inside a record, at any depth."""
    waiting = [("", record)]
    while waiting:
        path, value = waiting.pop()
        if path:
            yield path, JSON_TYPES[type(value)]
        if isinstance(value, dict):
            waiting += [(f"{path}.{name}" if path else name, inner) for name, inner in value.items()]
        elif isinstance(value, list):
            waiting += [(f"{path}[]", inner) for inner in value]


def landed_fields(spark: SparkSession, landing_root: str) -> DataFrame:
    """(file_name, field_path, json_type, n_values) of the files waiting in the landing folder.

    A path joins field names with dots and has ``[]`` for the elements of a list, as in
    ``times[].arrival.estimated``. A field seen with two types has two rows.
    """
    folder = f"{qualified(spark, landing_root).rstrip('/')}/{WAITING_PREFIX}"
    if not path_exists(folder):
        return spark.createDataFrame([], FIELDS)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, text in zip(batch.column("file_name").to_pylist(), batch.column("value").to_pylist()):
                counts = Counter(found for record in json.loads(text) for found in values_inside(record))
                rows = [(name, path, kind, n) for (path, kind), n in counts.items()]
                columns = zip(*rows) if rows else [[]] * 4
                kinds = [pa.string(), pa.string(), pa.string(), pa.int64()]
                names = ["file_name", "field_path", "json_type", "n_values"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    files = spark.read.text(f"{folder}*.json", wholetext=True)
    return files.select(base_name(F.col("_metadata.file_path")).alias("file_name"), "value").mapInArrow(listed, FIELDS)
