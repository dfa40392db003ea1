"""How each train's route changed over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.operators.observations import valid_records
from railpulse.schemas import TRIP_KEY


def trip_endpoints(records: DataFrame) -> DataFrame:
    """Each trip's first and last station as its latest poll names them.

    Only records that list a stop with a station code count. Records of one poll that differ
    give the smallest pair, NULL first.
    """
    listed = valid_records(records).where(F.exists("times", lambda s: s["code"].isNotNull()))
    latest = F.struct((-F.unix_seconds("collected_at_t")).alias("age"), F.col("from"), F.col("to"))
    return listed.groupBy(*TRIP_KEY).agg(F.min(latest).alias("m")).select(
        *TRIP_KEY, F.col("m.from").alias("from_loc"), F.col("m.to").alias("to_loc")
    )


def train_route_history(records: DataFrame) -> DataFrame:
    """The periods in which each train ran between the same endpoints.

    A period starts with the service date of its first trip and ends before the next one's; the
    current period has no end. A route that comes back after a change starts a new period. The
    windows hold one row per train and service date.
    """
    by_date = Window.partitionBy("train_id").orderBy("train_instance_date")
    same = F.col("from_loc").eqNullSafe(F.lag("from_loc").over(by_date)) & F.col("to_loc").eqNullSafe(
        F.lag("to_loc").over(by_date)
    )
    first = F.lag("train_instance_date").over(by_date).isNull()
    periods = (
        trip_endpoints(records)
        .withColumn("starts", (first | ~same).cast("int"))
        .withColumn("period", F.sum("starts").over(by_date))
        .groupBy("train_id", "period")
        .agg(
            F.min("train_instance_date").alias("valid_from"),
            F.min("from_loc").alias("from_loc"),
            F.min("to_loc").alias("to_loc"),
            F.count(F.lit(1)).alias("n_trips"),
        )
    )
    next_start = F.lead("valid_from").over(Window.partitionBy("train_id").orderBy("valid_from"))
    return periods.select(
        "train_id", "valid_from", next_start.alias("valid_to"), "from_loc", "to_loc", "n_trips"
    )


def delays_by_route(trips: DataFrame, periods: DataFrame) -> DataFrame:
    """Trip delays with the endpoints that each trip ran, for good: later route changes leave them.

    A trip belongs to the latest period of its train that began on or before its service date. Both
    sides have at most one row per train and date.
    """
    routes = periods.select("train_id", "valid_from", "valid_to", "from_loc", "to_loc")
    day = F.col("train_instance_date")
    within = (day >= F.col("valid_from")) & (F.col("valid_to").isNull() | (day < F.col("valid_to")))
    return (
        trips.withColumnRenamed("train_id", "trip_train_id")
        .join(routes, (F.col("trip_train_id") == F.col("train_id")) & within)
        .select(*TRIP_KEY, "valid_from", "from_loc", "to_loc", "stop_number", "delay_minutes")
    )


def route_change_effect(periods: DataFrame, trips: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Punctuality of each train in each of its route periods, and the change from the one before.

    ``trips`` are those of :func:`delays_by_route`; a period without known delays has NULL averages.
    """
    known = trips.where("delay_minutes IS NOT NULL").groupBy("train_id", "valid_from").agg(
        F.count("*").alias("n_trips"),
        F.count_if(F.col("delay_minutes") > threshold).alias("n_late"),
        F.avg("delay_minutes").alias("avg_delay"),
    )
    by_date = Window.partitionBy("train_id").orderBy("valid_from")
    return periods.drop("n_trips").join(known, ["train_id", "valid_from"], "left").select(
        "train_id",
        "valid_from",
        "from_loc",
        "to_loc",
        F.coalesce("n_trips", F.lit(0)).alias("n_trips"),
        F.coalesce("n_late", F.lit(0)).alias("n_late"),
        "avg_delay",
        (F.col("avg_delay") - F.lag("avg_delay").over(by_date)).alias("avg_delay_change"),
    )
