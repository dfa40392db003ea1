"""From snapshot records to stop observations.

A snapshot record is one train at one poll, with the full list of its stops. Every poll
repeats every stop, so one stop of one trip is observed many times. This module validates
records, quarantines what cannot be keyed, flattens the stop list, and numbers each trip's
stops consistently across all polls.

Plan shape. Whole records are large, so they stay where they were read. Only records whose
trip has several at one poll are compared with each other; a narrow count finds these polls.
Stop numbers come from a per-(trip, code) reduction that is partially aggregated before its
shuffle, and reach each record as one list per trip, before its stops are flattened. The lists
are stored first, so the planner knows their size and broadcasts them if they fit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railpulse.functions.time import parse_instant, parse_poll_label, parse_service_date
from railpulse.schemas import TRIP_KEY
from railpulse.session import stored
from railpulse.sources.fs import stored_bytes

RECORD_COLUMNS = [
    "train_id",
    "collected_at",
    "instance",
    "from",
    "to",
    "arrived",
    "departed",
    "lat",
    "lng",
    "speed",
    "direction",
    "times",
    "file_name",
]

# Input files of up to this size together are dealt out to all tasks.
DEALT_BYTES = 16 << 20


def with_poll_fields(records: DataFrame) -> DataFrame:
    """Adds the parsed poll time ``collected_at_t`` and service date ``train_instance_date``."""
    return records.withColumn("collected_at_t", parse_poll_label("collected_at")).withColumn(
        "train_instance_date", parse_service_date("instance")
    )


def parsed_records(records: DataFrame) -> DataFrame:
    """All records, repeats included, with parsed poll time and service date (NULL if bad)."""
    return with_poll_fields(records)


def _keyed_records(records: DataFrame) -> DataFrame:
    # A few small files would be flattened by as few tasks. Larger ones stay where they are, as whole
    # records take up to 15 times their stored size when they are sent, once for each use.
    spark = records.sparkSession
    files, tasks = records.inputFiles(), spark.sparkContext.defaultParallelism
    if 0 < len(files) < tasks and stored_bytes(spark, files) <= DEALT_BYTES:
        records = records.repartition(tasks, "train_id", "collected_at")
    cols = [c for c in RECORD_COLUMNS if c in records.columns]
    named = F.col("train_id").isNotNull() & F.col("collected_at").isNotNull() & F.col("instance").isNotNull()
    return with_poll_fields(records.where(named).select(*cols)).where(
        F.col("collected_at_t").isNotNull() & F.col("train_instance_date").isNotNull()
    )


def valid_records(records: DataFrame) -> DataFrame:
    """Records that can be keyed, each exact repeat once.

    A record is valid when its poll label is an exact ``yyyy-MM-dd_HH_mm`` UTC minute and its
    service date an exact ``yyyy-MM-dd`` date. Files delivered twice repeat their rows exactly.
    ``shared_poll`` marks records whose trip has several at that poll, repeats included; only
    these can be repeats, so only these are shuffled and compared whole.
    """
    keyed = _keyed_records(records)
    # Polls that share a hash by chance are compared too, which changes nothing.
    poll = F.xxhash64(*TRIP_KEY, "collected_at_t").alias("poll_hash")
    # Eight bytes for each such poll are broadcast, so that the other records are not shuffled.
    several = F.broadcast(keyed.select(poll).groupBy("poll_hash").count().where("count > 1").select("poll_hash"))
    hashed = keyed.withColumn("poll_hash", poll)
    alone = hashed.join(several, "poll_hash", "left_anti").drop("poll_hash")
    shared = hashed.join(several, "poll_hash", "left_semi").drop("poll_hash").distinct()
    return alone.withColumn("shared_poll", F.lit(False)).unionByName(shared.withColumn("shared_poll", F.lit(True)))


def record_rejects(records: DataFrame) -> DataFrame:
    """Records and stop elements that cannot be keyed, with the reason.

    ``bad_collected_at`` for an unparsable poll label, else ``bad_instance`` for a missing or
    unparsable service date (both with a NULL ``array_position``); in otherwise valid records,
    ``null_code`` for each stop element without a station code (1-based ``array_position``).
    """
    cols = [c for c in RECORD_COLUMNS if c in records.columns]
    # Most records have nothing to reject, so they are left out before repeats are removed.
    parsed = with_poll_fields(records.select(*cols)).where(
        F.col("collected_at_t").isNull()
        | F.col("train_instance_date").isNull()
        | F.exists("times", lambda s: s["code"].isNull())
    ).distinct()
    row_rejects = parsed.select(
        "file_name",
        "train_id",
        F.lit(None).cast("int").alias("array_position"),
        F.when(F.col("collected_at_t").isNull(), F.lit("bad_collected_at"))
        .when(F.col("train_instance_date").isNull(), F.lit("bad_instance"))
        .alias("reason"),
    ).where(F.col("reason").isNotNull())
    element_rejects = (
        parsed.where(F.col("collected_at_t").isNotNull() & F.col("train_instance_date").isNotNull())
        .select("file_name", "train_id", F.posexplode("times").alias("pos", "stop"))
        .where(F.col("stop.code").isNull())
        .select(
            "file_name",
            "train_id",
            (F.col("pos") + 1).cast("int").alias("array_position"),
            F.lit("null_code").alias("reason"),
        )
    )
    return row_rejects.unionByName(element_rejects)


def explode_stops(valid: DataFrame, carried: Sequence[str | Column] = ()) -> DataFrame:
    """One flat row per stop element that has a station code, with parsed stop times.

    A record whose stop list is NULL or empty yields nothing. ``array_position`` is 1-based.
    ``carried`` columns of the record are repeated on each of its rows.
    """
    kept = valid.select(*carried).columns
    return valid.select(
        "train_id",
        "train_instance_date",
        "instance",
        "collected_at",
        "collected_at_t",
        "file_name",
        "from",
        "to",
        "arrived",
        "departed",
        F.col("lat").alias("latitude"),
        F.col("lng").alias("longitude"),
        "speed",
        "direction",
        *carried,
        F.posexplode("times").alias("pos", "stop"),
    ).where(F.col("stop.code").isNotNull()).select(
        "train_id",
        "train_instance_date",
        "instance",
        "collected_at",
        "collected_at_t",
        "file_name",
        "from",
        "to",
        "arrived",
        "departed",
        (F.col("pos") + 1).cast("int").alias("array_position"),
        F.col("stop.code").alias("code"),
        F.col("stop.station").alias("station"),
        F.col("stop.estimated").alias("estimated"),
        F.col("stop.scheduled").alias("scheduled_text"),
        F.col("stop.eta").alias("eta"),
        F.col("stop.diff").alias("diff"),
        F.col("stop.diffMin").alias("diffMin"),
        parse_instant("stop.scheduled").alias("scheduled"),
        parse_instant("stop.arrival.scheduled").alias("arrival_scheduled"),
        parse_instant("stop.arrival.estimated").alias("arrival_eta"),
        parse_instant("stop.departure.scheduled").alias("departure_scheduled"),
        parse_instant("stop.departure.estimated").alias("departure_estimated"),
        "latitude",
        "longitude",
        "speed",
        "direction",
        *kept,
    )


def latest_first_order(poll: str = "collected_at_t", position: str = "array_position") -> F.Column:
    """One long that orders observations by latest poll first, then lowest array position.

    Poll times are whole minutes, so seconds times 2^20 leaves room for a million positions
    without overflow; a single fixed-width key keeps ``max_by`` on Spark's hash aggregation.
    """
    return F.unix_seconds(F.col(poll)) * F.lit(1 << 20) - F.col(position).cast("long")


def trip_stops(elements: DataFrame, with_station: bool = False) -> DataFrame:
    """Each trip's distinct stops with their schedule and stop number.

    Each code keeps the schedule of its observation with the latest poll, then the lowest
    array position. Codes are numbered 1..n by scheduled arrival (NULL first, so the origin
    is 1), then scheduled departure (NULL first), then code. The choice is a hash aggregate
    over fixed-width values, partially aggregated before the shuffle; ``with_station`` also
    carries the chosen observation's station name.
    """
    order = latest_first_order()
    picks = [
        F.timestamp_micros(F.max_by(F.unix_micros("arrival_scheduled"), order)).alias("arrival_scheduled"),
        F.timestamp_micros(F.max_by(F.unix_micros("departure_scheduled"), order)).alias(
            "departure_scheduled"
        ),
    ]
    if with_station:
        picks.append(F.max_by("station", order).alias("station"))
    chosen = elements.groupBy(*TRIP_KEY, "code").agg(*picks)
    numbering = Window.partitionBy(*TRIP_KEY).orderBy(
        F.col("arrival_scheduled").asc_nulls_first(),
        F.col("departure_scheduled").asc_nulls_first(),
        F.col("code").asc(),
    )
    return chosen.withColumn("stop_number", F.row_number().over(numbering).cast("int"))


def numbered_observations(valid: DataFrame, stops: DataFrame) -> DataFrame:
    """One typed row per counted stop element of the valid records, with its stop number.

    ``stops`` are the trips' numbered stops. A stop number can occur several times at one poll:
    ``first_listed`` marks the row with the lowest array position, ``first_placed`` such a row
    among those with both coordinates.
    """
    by_number = F.sort_array(F.collect_list(F.struct("stop_number", "code")))
    lists = stops.groupBy(*TRIP_KEY).agg(by_number.alias("numbered")).select(
        *TRIP_KEY, F.col("numbered.code").alias("trip_codes")
    )
    records = valid.join(stored(lists, "trip-codes"), TRIP_KEY, "left")
    number = F.array_position("trip_codes", F.col("code")).cast("int")
    placed = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()

    rows = explode_stops(records.where(~F.col("shared_poll")), ["trip_codes", F.col("times.code").alias("record_codes")])
    first = F.array_position("record_codes", F.col("code")) == F.col("array_position")
    alone = rows.withColumns({"stop_number": number, "first_listed": first, "first_placed": first & placed})

    rows = explode_stops(records.where("shared_poll"), ["trip_codes"]).withColumn("stop_number", number)
    same_stop = Window.partitionBy(*TRIP_KEY, "stop_number", "collected_at_t")
    shared = rows.withColumns(
        {
            "first_listed": F.row_number().over(same_stop.orderBy("array_position")) == 1,
            "first_placed": placed & (F.row_number().over(same_stop.orderBy(placed.desc(), "array_position")) == 1),
        }
    )
    return alone.drop("trip_codes", "record_codes").unionByName(shared.drop("trip_codes"))


def stop_observations(records: DataFrame) -> DataFrame:
    """One typed row per counted stop element of a valid record, with its stop number.

    This is the shared working table of the star schema, the marts and the reports.
    """
    valid = valid_records(records)
    return numbered_observations(valid, trip_stops(explode_stops(valid)))


OBSERVATION_COLUMNS = [
    "train_id",
    "train_instance_date",
    "code",
    "station",
    "collected_at_t",
    "array_position",
    "stop_number",
    "eta",
    "diff",
    "diffMin",
    "arrival_scheduled",
    "arrival_eta",
    "departure_scheduled",
    "departure_estimated",
    "latitude",
    "longitude",
    "speed",
    "direction",
]


def stop_time_texts(records: DataFrame) -> DataFrame:
    """Every distinct stop time text of the feed with the instant it denotes (NULL if none)."""
    stops = records.select(F.explode("times").alias("s"))
    texts = stops.select(
        F.explode(
            F.array(
                F.col("s.estimated"),
                F.col("s.scheduled"),
                F.col("s.arrival.estimated"),
                F.col("s.arrival.scheduled"),
                F.col("s.departure.estimated"),
                F.col("s.departure.scheduled"),
            )
        ).alias("text")
    ).where(F.col("text").isNotNull())
    return texts.distinct().select("text", parse_instant("text").alias("parsed"))


def poll_labels(records: DataFrame) -> DataFrame:
    """Every distinct poll label with its parsed poll time (NULL when malformed)."""
    return (
        records.select("collected_at")
        .distinct()
        .select("collected_at", parse_poll_label("collected_at").alias("collected_at_t"))
    )
