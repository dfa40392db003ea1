"""The two delay marts: the stop-by-stop delay series and each trip's furthest reached stop.

Both work on rows shaped like the time fact (one per trip, stop number and poll): a batch's
numbered observations, or the merged core time fact. Every window stays inside one trip,
so a mart can be recomputed exactly for just the trips a new batch touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.functions.delays import delay_change, delay_minutes
from railpulse.functions.keys import record_key, route_stop_key, trip_key
from railpulse.schemas import TRIP_KEY

REACHED = "ARR"

SERIES_VALUES = [
    "station_code",
    "collected_at",
    "arrival_eta",
    "arrival_scheduled",
    "departure_estimated",
    "departure_scheduled",
]

SERIES_COLUMNS = [
    "train_id",
    "train_instance_date",
    "stop_number",
    "station_code",
    "collected_at",
    "arrival_eta",
    "arrival_scheduled",
    "departure_estimated",
    "departure_scheduled",
    "delay_minutes",
    "previous_delay_minutes",
    "delay_diff_minutes",
]


def fact_rows(observations: DataFrame) -> DataFrame:
    """Adapts numbered observations to the time-fact shape the marts read."""
    return observations.select(
        *TRIP_KEY,
        "stop_number",
        "code",
        F.col("collected_at_t").alias("collected_at"),
        "array_position",
        "eta",
        "arrival_eta",
        "arrival_scheduled",
        "departure_estimated",
        "departure_scheduled",
    )


def reached_stops(fact: DataFrame) -> DataFrame:
    """One reached observation per trip and stop number.

    Reached means ``eta`` is exactly ``ARR``. Among a stop's reached observations the one with
    the earliest scheduled arrival (NULL first) wins, then the latest poll, so the feed's
    latest revision of the actual time is kept; then the lowest array position.
    """
    position = F.col("array_position") if "array_position" in fact.columns else F.lit(0)
    reached = fact.where(F.col("eta") == REACHED).withColumn("station_code", F.col("code"))
    picked = reached.groupBy(*TRIP_KEY, "stop_number").agg(
        F.min_by(
            F.struct(*SERIES_VALUES),
            F.struct(
                F.col("arrival_scheduled"),
                (-F.unix_micros("collected_at")).alias("neg_poll"),
                position.alias("pos"),
            ),
        ).alias("v")
    )
    return picked.select(
        *TRIP_KEY, "stop_number", *[F.col(f"v.{c}").alias(c) for c in SERIES_VALUES]
    )


def stop_delay_series(fact: DataFrame) -> DataFrame:
    """Delay at each reached stop, the previous reached stop's delay, and the delay gained.

    ``previous_delay_minutes`` is the delay at the trip's reached stop with the next lower
    number (gaps skipped, a NULL delay kept as NULL); ``delay_diff_minutes`` is the change, or
    the delay itself when there is no previous value. An origin has no arrival, so no delay.
    """
    by_trip = Window.partitionBy(*TRIP_KEY).orderBy("stop_number")
    return (
        reached_stops(fact)
        .withColumn("delay_minutes", delay_minutes("arrival_eta", "arrival_scheduled"))
        .withColumn("previous_delay_minutes", F.lag("delay_minutes").over(by_trip))
        .withColumn(
            "delay_diff_minutes", delay_change("delay_minutes", "previous_delay_minutes")
        )
        .select(*SERIES_COLUMNS)
    )


def with_trip_key(rows: DataFrame) -> DataFrame:
    """Adds the surrogate key of each row's trip, with which historic tables are joined."""
    return rows.withColumn(
        "train_instance_id", trip_key(F.col("train_instance_date").cast("string"), "train_id")
    )


def with_record_keys(series: DataFrame) -> DataFrame:
    """Adds the surrogate keys of the observation that each row of the stop mart keeps."""
    return (
        with_trip_key(series)
        .withColumn("train_stop_id", route_stop_key("train_id", "stop_number", "station_code"))
        .withColumn("train_stop_record_id", record_key("train_instance_id", "stop_number", "collected_at"))
    )


TRIP_MART_COLUMNS = [
    "train_id",
    "train_instance_date",
    "stop_number",
    "arrival_eta",
    "arrival_scheduled",
    "departure_estimated",
    "departure_scheduled",
    "departing_location",
    "final_arrival_destination",
]


def last_reached_stops(series: DataFrame) -> DataFrame:
    """Each trip's row of the series with the highest stop number (then latest estimate)."""
    values = [
        "stop_number",
        "station_code",
        "arrival_eta",
        "arrival_scheduled",
        "departure_estimated",
        "departure_scheduled",
        "delay_minutes",
    ]
    picked = series.groupBy(*TRIP_KEY).agg(
        F.max_by(F.struct(*values), F.struct("stop_number", "arrival_eta")).alias("v")
    )
    return picked.select(*TRIP_KEY, *[F.col(f"v.{c}").alias(c) for c in values])


def trip_last_stop(series: DataFrame, trains: DataFrame) -> DataFrame:
    """Each trip's furthest reached stop beside its train's route endpoints.

    A trip under way shows its last reached stop next to the route's final destination; a
    trip with no reached stop is absent; a train missing from the dimension has NULL endpoints.
    The result also carries the stop's ``station_code`` and ``delay_minutes`` (the trip delay).
    """
    endpoints = trains.select(
        "train_id",
        F.col("from_loc").alias("departing_location"),
        F.col("to_loc").alias("final_arrival_destination"),
    )
    return last_reached_stops(series).join(endpoints, "train_id", "left")


def trip_delays(series: DataFrame, trains: DataFrame | None = None) -> DataFrame:
    """Trip delay: the delay at each trip's furthest reached stop; trips without one left out."""
    last = last_reached_stops(series) if trains is None else trip_last_stop(series, trains)
    return last.where(F.col("delay_minutes").isNotNull())
