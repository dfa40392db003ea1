"""How a day's late rate was restated as snapshot files landed late.

Only trips with new files change a figure. Each trip is worked out once for every date on which files of
it landed, from what was known then; the changes between these versions add up to the figures of all dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.operators import marts
from railpulse.operators.observations import stop_observations, with_poll_fields
from railpulse.operators.reports import LATE_MINUTES
from railpulse.session import stored
from railpulse.sources.lake import first_landings

VERSION = "yyyy-MM-dd/"


def trip_versions(records: DataFrame, listing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each trip's landing dates, and its records as known on each of them.

    In both, ``train_id`` begins with the landing date, so versions count as trips of their own.
    """
    landed = F.to_date(F.to_utc_timestamp("first_landed_at", F.current_timezone()))
    files = first_landings(listing).select("file_name", landed.alias("landed_on"))
    # Both small sides are broadcast, so that whole records are not shuffled.
    known = with_poll_fields(records.join(F.broadcast(stored(files, "landing-dates")), "file_name")).where(
        "train_id IS NOT NULL AND collected_at_t IS NOT NULL AND train_instance_date IS NOT NULL"
    )
    versions = known.select("train_id", "train_instance_date", F.col("landed_on").alias("known_on")).distinct()
    versions = stored(versions, "trip-versions")
    named = F.concat(F.date_format("known_on", VERSION), "train_id")
    until = known.join(F.broadcast(versions), ["train_id", "train_instance_date"]).where("landed_on <= known_on")
    return versions.withColumn("version", named), until.withColumn("train_id", named).select(*records.columns)


def delay_rate_restatements(records: DataFrame, listing: DataFrame, threshold: float = LATE_MINUTES) -> DataFrame:
    """One row for each service date and landing date that changed its number of trips or late trips.

    Files without an object in the ``listing`` are left out. ``version`` counts a service date's rows.
    """
    versions, until = trip_versions(records, listing)
    series = marts.stop_delay_series(marts.fact_rows(stop_observations(until)))
    delays = marts.trip_delays(series).select(F.col("train_id").alias("version"), "train_instance_date", "delay_minutes")
    by_trip = Window.partitionBy("train_id", "train_instance_date").orderBy("known_on")
    figures = versions.join(delays, ["version", "train_instance_date"], "left").select(
        "train_id",
        "train_instance_date",
        "known_on",
        F.col("delay_minutes").isNotNull().cast("long").alias("known"),
        F.coalesce(F.col("delay_minutes") > threshold, F.lit(False)).cast("long").alias("late"),
    )

    def change(name: str) -> F.Column:
        return F.col(name) - F.coalesce(F.lag(name).over(by_trip), F.lit(0))

    changes = figures.select("train_instance_date", "known_on", change("known").alias("known"), change("late").alias("late"))
    by_date = Window.partitionBy("train_instance_date").orderBy("known_on")
    return (
        changes.groupBy("train_instance_date", "known_on")
        .agg(F.sum("known").alias("known"), F.sum("late").alias("late"))
        .where("known <> 0 OR late <> 0")
        .select(
            "train_instance_date",
            "known_on",
            F.row_number().over(by_date).cast("int").alias("version"),
            F.sum("known").over(by_date).alias("n_trips"),
            F.sum("late").over(by_date).alias("n_late"),
        )
        .withColumn("late_rate", F.when(F.col("n_trips") > 0, F.col("n_late") / F.col("n_trips")))
    )
