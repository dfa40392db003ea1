"""Where delays began: every late arrival is traced back, also through trains that it waited for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.operators.reports import LATE_MINUTES
from railpulse.schemas import TRIP_KEY
from railpulse.session import cut_lineage

STOP = [*TRIP_KEY, "stop_number"]


def direct_causes(series: DataFrame, threshold: float = LATE_MINUTES) -> DataFrame:
    """(stop, cause, handovers) of each late arrival; the cause is NULL for a first cause.

    A train that was late at its previous stop brought the delay along. Otherwise it may have waited there
    for a late train that arrived between its planned and its real departure: the last such one. Waits and
    arrivals meet by station and hour, so a busy station's rows are spread over its hours.
    """
    by_trip = Window.partitionBy(*TRIP_KEY).orderBy("stop_number")
    stop = F.struct(*STOP)
    late = F.coalesce(F.col("delay_minutes") > threshold, F.lit(False))
    previous = F.struct(
        stop.alias("stop"), late.alias("late"), "station_code", "departure_scheduled", "departure_estimated"
    )
    rows = series.select(
        stop.alias("stop"), late.alias("late"), "station_code", "arrival_eta", F.lag(previous).over(by_trip).alias("p")
    ).where("late")
    hour = F.floor(F.unix_seconds("arrival_eta") / 3600)
    arrivals = rows.select("station_code", hour.alias("hour"), F.col("arrival_eta").alias("arrived"), F.col("stop").alias("other"))
    left, planned = F.col("p.departure_estimated"), F.col("p.departure_scheduled")
    hours = F.sequence(F.floor(F.unix_seconds(planned) / 3600), F.floor(F.unix_seconds(left) / 3600))
    waits = rows.where(~F.col("p.late") & (planned < left)).select(
        "stop", F.col("p.station_code").alias("station_code"), planned.alias("planned"), left.alias("left"), F.explode(hours).alias("hour")
    )
    met = (
        waits.join(arrivals, ["station_code", "hour"])
        .where((F.col("arrived") > F.col("planned")) & (F.col("arrived") <= F.col("left")))
        .where((F.col("stop.train_id") != F.col("other.train_id")) | (F.col("stop.train_instance_date") != F.col("other.train_instance_date")))
        .groupBy("stop")
        .agg(F.min(F.struct((-F.unix_micros("arrived")).alias("age"), "other")).alias("m"))
        .select("stop", F.col("m.other").alias("waited_for"))
    )
    return rows.join(met, "stop", "left").select(
        "stop",
        F.when(F.col("p.late"), F.col("p.stop")).otherwise(F.col("waited_for")).alias("cause"),
        F.when(F.col("p.late") | F.col("waited_for").isNull(), 0).otherwise(1).alias("handovers"),
    )


def first_causes(series: DataFrame, threshold: float = LATE_MINUTES) -> DataFrame:
    """The first cause of every late arrival and how often the delay passed to another train on the way.

    Each round doubles the length of the chains that are followed, so their number grows with the logarithm
    of the longest one. When a round settles no arrival, those left run into a loop and get NULLs.
    """
    spark = series.sparkSession
    causes = cut_lineage(direct_causes(series, threshold), spark, "causes")
    done = causes.where("cause IS NULL").select("stop", F.col("stop").alias("first"), F.lit(0).alias("handovers"))
    open_ = causes.where("cause IS NOT NULL")
    while True:
        settled = done.select(F.col("stop").alias("cause"), "first", F.col("handovers").alias("more"))
        ahead = open_.select(F.col("stop").alias("cause"), F.col("cause").alias("next"), F.col("handovers").alias("further"))
        step = cut_lineage(
            open_.join(settled, "cause", "left").join(ahead, "cause", "left").select(
                "stop",
                "first",
                F.when(F.col("first").isNull(), F.coalesce("next", "cause")).alias("cause"),
                (F.col("handovers") + F.coalesce("more", "further", F.lit(0))).alias("handovers"),
            ),
            spark,
            "cause-chains",
        )
        new = step.where("first IS NOT NULL").select("stop", "first", "handovers")
        if new.isEmpty():
            break
        done = done.unionByName(new)
        open_ = step.where("first IS NULL").select("stop", "cause", "handovers")
    nothing = F.lit(None)
    loops = open_.select("stop", nothing.cast(done.schema["first"].dataType).alias("first"), nothing.cast("int").alias("handovers"))
    return done.unionByName(loops).select(
        "stop.*",
        F.col("first.train_id").alias("cause_train_id"),
        F.col("first.train_instance_date").alias("cause_date"),
        F.col("first.stop_number").alias("cause_stop_number"),
        F.col("handovers").cast("int").alias("n_handovers"),
    )
