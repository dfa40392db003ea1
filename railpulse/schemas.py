"""Declared schemas of the feed's raw records and the merge keys of the modelled tables.

The feed is read with these schemas instead of inference: a missing field becomes NULL,
an unknown field is ignored, and no extra pass over the files is needed to guess types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

TIME_PAIR = StructType(
    [
        StructField("estimated", StringType()),
        StructField("scheduled", StringType()),
    ]
)

STOP = StructType(
    [
        StructField("station", StringType()),
        StructField("code", StringType()),
        StructField("estimated", StringType()),
        StructField("scheduled", StringType()),
        StructField("eta", StringType()),
        StructField("diff", StringType()),
        StructField("diffMin", LongType()),
        StructField("departure", TIME_PAIR),
        StructField("arrival", TIME_PAIR),
    ]
)

# One train as the feed reports it, without the fields the collector adds.
TRAIN_FIELDS = [
    StructField("instance", StringType()),
    StructField("from", StringType()),
    StructField("to", StringType()),
    StructField("arrived", BooleanType()),
    StructField("departed", BooleanType()),
    StructField("lat", DoubleType()),
    StructField("lng", DoubleType()),
    StructField("speed", DoubleType()),
    StructField("direction", DoubleType()),
    StructField("times", ArrayType(STOP)),
]

FEED_RECORD = StructType(TRAIN_FIELDS)

# A raw feed response: an object from train number to its record.
FEED_PAYLOAD = MapType(StringType(), FEED_RECORD)

# One element of a landed snapshot file: the feed record plus the collector's stamps.
SNAPSHOT_RECORD = StructType(
    [StructField("train_id", StringType()), StructField("collected_at", StringType())]
    + TRAIN_FIELDS
)

# Natural merge keys of the modelled tables. Surrogate hash keys are carried as columns but
# the merges use the natural keys, which cannot collide.
TRIP_KEY = ["train_id", "train_instance_date"]

MERGE_KEYS = {
    "train_dim": ["train_id"],
    "station_dim": ["code"],
    "train_time_dim": ["train_instance_date"],
    "route_stop_dim": ["train_id", "station_code", "stop_number"],
    "train_position_fact": ["train_id", "train_instance_date", "stop_number", "collected_at_t"],
    "train_time_fact": ["train_id", "train_instance_date", "stop_number", "collected_at"],
    "time_series_train": ["train_id", "train_instance_date", "stop_number"],
    "on_time_train_instance": ["train_id", "train_instance_date"],
}

# Storage layout of the staging and core tables: date-partitioned facts, trip-clustered time fact.
# A stop's polls follow each other there: most of its values stay the same from poll to poll, so a merge
# that reads rows in that order shuffles half as many bytes.
PARTITION_COLUMNS = {
    "train_position_fact": ["train_instance_date"],
    "train_time_fact": ["train_instance_date"],
    "time_series_train": ["train_instance_date"],
    "on_time_train_instance": ["train_instance_date"],
    "observations": ["train_instance_date"],
    "first_arrivals": ["train_instance_date"],
    "late_counts_by_date": ["train_instance_date"],
    "polled_trains": ["poll_date"],
    "feed_polls": ["poll_date"],
    "silent_trains": ["train_instance_date"],
    "rejects": ["batch_id"],
    "snapshot_archive": ["poll_date"],
    "station_delay_summaries": ["train_instance_date"],
}
CLUSTER_COLUMNS = {
    "train_time_fact": ["train_id", "train_instance_date", "stop_number", "collected_at"],
    "time_series_train": ["train_id", "stop_number"],
    "on_time_train_instance": ["train_id", "train_instance_date"],
}

STAR_TABLES = [
    "train_dim",
    "station_dim",
    "train_time_dim",
    "route_stop_dim",
    "train_position_fact",
    "train_time_fact",
]
MART_TABLES = ["time_series_train", "on_time_train_instance"]
