"""The star schema: four dimensions and two facts built from one batch of snapshot records.

Every builder takes the batch's valid records, flattened elements or numbered observations
(see :mod:`railpulse.operators.observations`) and returns a plain DataFrame. Choices that
the feed leaves open are made deterministic: the latest poll wins, then the smallest value
in binary order, then the lowest array position.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.functions.keys import record_key, route_stop_key, trip_key
from railpulse.functions.time import calendar_parts
from railpulse.operators.observations import (
    explode_stops,
    numbered_observations,
    trip_stops,
    valid_records,
)
from railpulse.schemas import TRIP_KEY


def _latest_first(poll: str = "collected_at_t") -> F.Column:
    return (-F.unix_micros(F.col(poll))).alias("neg_poll")


def train_dim(valid: DataFrame) -> DataFrame:
    """Each train number with its route endpoints.

    Endpoints come from the train's valid record with the latest poll that lists a stop with a
    station code; among records of that poll, the smallest (from, to) pair in binary order,
    NULL smallest. A single aggregate:
    partial minima are taken before the shuffle, so a train in every poll costs one row per task.
    """
    listed = valid.where(F.exists("times", lambda s: s["code"].isNotNull()))
    best = listed.groupBy("train_id").agg(
        F.min(F.struct(_latest_first(), F.col("from"), F.col("to"))).alias("m")
    )
    return best.select(
        "train_id", F.col("m.from").alias("from_loc"), F.col("m.to").alias("to_loc")
    )


def station_dim(elements: DataFrame) -> DataFrame:
    """Each station code with the name reported at its latest poll (smallest name on ties).

    Names are kept byte for byte, so a rename or a spelling variant in the latest poll wins.
    """
    best = elements.groupBy("code").agg(
        F.min(F.struct(_latest_first(), F.col("station"))).alias("m")
    )
    return best.select("code", F.col("m.station").alias("station"))


def time_dim(elements: DataFrame) -> DataFrame:
    """Calendar attributes of every service date that has at least one stop observation."""
    dates = elements.select("train_instance_date").distinct()
    return dates.select("train_instance_date", *calendar_parts("train_instance_date"))


def route_stop_dim(stops: DataFrame) -> DataFrame:
    """Which station each train serves at each stop number, with its route-stop key.

    A train whose trips number a station differently (another stop list on another day, or a
    revised list) has one row per number.
    """
    return (
        stops.select("train_id", F.col("code").alias("station_code"), "stop_number")
        .distinct()
        .withColumn("train_stop_id", route_stop_key("train_id", "stop_number", "station_code"))
    )


def position_fact(observations: DataFrame) -> DataFrame:
    """Position, speed and direction per trip, stop number and poll.

    Only observations with both coordinates count. The position is a property of the record,
    so it repeats once per stop number of the trip; this keeps the fact one-to-one with the
    time fact on the record key.
    """
    return (
        observations.where("first_placed")
        .select(
            "train_id",
            "train_instance_date",
            "stop_number",
            "collected_at_t",
            "latitude",
            "longitude",
            "speed",
            "direction",
            trip_key("instance", "train_id").alias("train_instance_id"),
        )
        .withColumn(
            "train_stop_record_id",
            record_key("train_instance_id", "stop_number", "collected_at_t"),
        )
    )


TIME_FACT_VALUES = [
    "code",
    "arrived",
    "departed",
    "estimated",
    "scheduled",
    "eta",
    "diff",
    "diffMin",
    "departure_estimated",
    "departure_scheduled",
    "arrival_eta",
    "arrival_scheduled",
    "instance",
]


def time_fact(observations: DataFrame) -> DataFrame:
    """Every stop observation, typed and keyed: one row per trip, stop number and poll.

    A station listed twice in one trip shares a stop number; its lower array position is
    kept. Those rows are already marked, so none are shuffled here.
    """
    flat = observations.where("first_listed").select(
        "train_id",
        "train_instance_date",
        "stop_number",
        F.col("collected_at_t").alias("collected_at"),
        *TIME_FACT_VALUES,
    )
    return (
        flat.withColumn("train_instance_id", trip_key("instance", "train_id"))
        .withColumn("train_stop_id", route_stop_key("train_id", "stop_number", "code"))
        .withColumn(
            "train_stop_record_id", record_key("train_instance_id", "stop_number", "collected_at")
        )
        .drop("instance")
    )


def preview_fact(fact: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows of the time fact by natural key (a top-n, not a full sort)."""
    return fact.orderBy("train_id", "train_instance_date", "stop_number", "collected_at").limit(n)


class StarBatch:
    """The six staging tables of one batch, by name, plus the shared intermediate results.

    Stops are numbered only once a table that needs them is asked for.
    """

    def __init__(self, valid: DataFrame):
        self.valid = valid
        self.elements = explode_stops(valid)
        self.stops = trip_stops(self.elements)
        self.tables = StagingTables(self)

    @cached_property
    def observations(self) -> DataFrame:
        return numbered_observations(self.valid, self.stops)


class StagingTables(Mapping):
    """Table name to DataFrame, each built when it is looked up."""

    BUILDERS = {
        "train_dim": lambda b: train_dim(b.valid),
        "station_dim": lambda b: station_dim(b.elements),
        "train_time_dim": lambda b: time_dim(b.elements),
        "route_stop_dim": lambda b: route_stop_dim(b.stops),
        "train_position_fact": lambda b: position_fact(b.observations),
        "train_time_fact": lambda b: time_fact(b.observations),
    }

    def __init__(self, batch: StarBatch):
        self.batch = batch

    def __getitem__(self, name: str) -> DataFrame:
        return self.BUILDERS[name](self.batch)

    def __iter__(self) -> Iterator[str]:
        return iter(self.BUILDERS)

    def __len__(self) -> int:
        return len(self.BUILDERS)


def star_schema(records: DataFrame) -> StarBatch:
    """Builds all six staging tables of one batch from its snapshot records.

    The tables share one plan for validation, flattening and numbering; callers writing several
    tables should store the valid records first and make a :class:`StarBatch` of these.
    """
    return StarBatch(valid_records(records))


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each table as ``(table_name, n_rows)``, one aggregate per table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


__all__ = [
    "StarBatch",
    "position_fact",
    "preview_fact",
    "route_stop_dim",
    "star_schema",
    "station_dim",
    "table_row_counts",
    "time_dim",
    "time_fact",
    "train_dim",
    "trip_stops",
    "TRIP_KEY",
]
