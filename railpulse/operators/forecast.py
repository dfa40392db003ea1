"""Learned forecasts on top of the marts, trained and scored with Spark ML.

Two models, both fitted with distributed Spark ML estimators on features computed by
DataFrame expressions (no data leaves the executors except model coefficients). The
feature table is materialised once before fitting, since iterative solvers read it many
times:

- an arrival-delay regressor: from what the feed shows at a poll about a stop not yet
  reached, predict that stop's final arrival delay;
- a terminus-lateness classifier: from a trip's first reached stops, predict whether it will
  reach its final stop more than five minutes late.

Trips are assigned to a training or a held-out split by a hash of their key, so all rows of
one trip fall on the same side; every row is scored, and the ``split`` column tells which
rows the model never saw.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.functions.delays import minutes_between
from railpulse.schemas import TRIP_KEY
from railpulse.session import cut_lineage

HELD_OUT_BUCKETS = 5  # one trip in five is held out


def trip_split(held_out_buckets: int = HELD_OUT_BUCKETS) -> F.Column:
    """``train`` or ``test`` by a hash of the trip key (stable across runs)."""
    bucket = F.pmod(F.xxhash64(*TRIP_KEY), F.lit(held_out_buckets))
    return F.when(bucket == 0, F.lit("test")).otherwise(F.lit("train"))


def forecast_features(observations: DataFrame, series: DataFrame) -> DataFrame:
    """One row per observation of a not-yet-reached stop, with features known at poll time
    and, where the stop was later reached, its final delay as the label."""
    at_poll = observations.groupBy(*TRIP_KEY, "collected_at_t").agg(
        F.max(F.when(F.col("eta") == "ARR", F.col("stop_number"))).alias("last_reached"),
        F.max_by(
            minutes_between("arrival_scheduled", "arrival_eta"),
            F.when(F.col("eta") == "ARR", F.col("stop_number")),
        ).alias("current_delay"),
    )
    upcoming = observations.where(
        ~F.col("eta").eqNullSafe(F.lit("ARR"))
        & F.col("arrival_eta").isNotNull()
        & F.col("arrival_scheduled").isNotNull()
    ).select(
        *TRIP_KEY,
        "stop_number",
        "collected_at_t",
        minutes_between("arrival_scheduled", "arrival_eta").alias("feed_delay"),
        minutes_between("collected_at_t", "arrival_scheduled").alias("minutes_ahead"),
        F.hour("arrival_scheduled").cast("double").alias("hour"),
        F.coalesce(F.col("speed"), F.lit(0.0)).alias("speed"),
    )
    labels = series.where(F.col("delay_minutes").isNotNull()).select(
        *TRIP_KEY, "stop_number", F.col("delay_minutes").alias("actual_delay")
    )
    return (
        upcoming.join(at_poll, [*TRIP_KEY, "collected_at_t"], "left")
        .join(labels, [*TRIP_KEY, "stop_number"], "left")
        .withColumn("stops_ahead", (F.col("stop_number") - F.coalesce("last_reached", F.lit(0))).cast("double"))
        .withColumn("current_delay", F.coalesce("current_delay", F.lit(0.0)))
        .withColumn("split", trip_split())
    )


FORECAST_INPUTS = ["feed_delay", "minutes_ahead", "stops_ahead", "current_delay", "hour", "speed"]


def arrival_delay_forecast(observations: DataFrame, series: DataFrame) -> DataFrame:
    """Predicted final arrival delay for every upcoming-stop observation.

    A linear model fitted on the training trips' labelled rows. Columns: the observation's
    key, the feed's own delay estimate, the prediction, the final delay (NULL if the stop
    was never reached) and the split.
    """
    rows = forecast_features(observations, series)
    assembled = VectorAssembler(inputCols=FORECAST_INPUTS, outputCol="features").transform(rows)
    assembled = cut_lineage(assembled, observations.sparkSession, "forecast-features")
    train = assembled.where((F.col("split") == "train") & F.col("actual_delay").isNotNull())
    model = LinearRegression(featuresCol="features", labelCol="actual_delay", regParam=0.01).fit(train)
    scored = model.transform(assembled)
    return scored.select(
        *TRIP_KEY,
        "stop_number",
        F.col("collected_at_t").alias("collected_at"),
        F.col("feed_delay").alias("feed_delay_min"),
        F.col("prediction").alias("predicted_delay_min"),
        F.col("actual_delay").alias("actual_delay_min"),
        "split",
    )


def terminus_features(series: DataFrame, stops: DataFrame, first_k: int = 3, threshold: float = 5.0) -> DataFrame:
    """Per trip that reached its last stop: delays at its first ``first_k`` reached stops with
    a delay, and whether it arrived more than ``threshold`` minutes late."""
    last = stops.groupBy(*TRIP_KEY).agg(F.max("stop_number").alias("last_stop"))
    delays = series.where(F.col("delay_minutes").isNotNull())
    terminus = delays.join(last, TRIP_KEY).where(F.col("stop_number") == F.col("last_stop")).select(
        *TRIP_KEY, (F.col("delay_minutes") > threshold).cast("double").alias("late")
    )
    early = delays.join(last, TRIP_KEY).where(F.col("stop_number") < F.col("last_stop"))
    ranked = early.withColumn(
        "k", F.row_number().over(Window.partitionBy(*TRIP_KEY).orderBy("stop_number"))
    ).where(F.col("k") <= first_k)
    wide = ranked.groupBy(*TRIP_KEY).agg(
        *[F.max(F.when(F.col("k") == i, F.col("delay_minutes"))).alias(f"delay_{i}") for i in range(1, first_k + 1)],
        F.avg("delay_diff_minutes").alias("mean_gained"),
        F.count(F.lit(1)).cast("double").alias("n_early"),
    )
    filled = wide.select(
        *TRIP_KEY,
        *[F.coalesce(F.col(f"delay_{i}"), F.lit(0.0)).alias(f"delay_{i}") for i in range(1, first_k + 1)],
        F.coalesce("mean_gained", F.lit(0.0)).alias("mean_gained"),
        "n_early",
    )
    return filled.join(terminus, TRIP_KEY).withColumn("split", trip_split())


def terminus_lateness_classifier(series: DataFrame, stops: DataFrame, first_k: int = 3) -> DataFrame:
    """Probability that each finished trip arrived more than five minutes late, from its first
    reached stops, by a logistic model fitted on the training trips."""
    rows = terminus_features(series, stops, first_k)
    inputs = [f"delay_{i}" for i in range(1, first_k + 1)] + ["mean_gained", "n_early"]
    assembled = VectorAssembler(inputCols=inputs, outputCol="features").transform(rows)
    assembled = cut_lineage(assembled, series.sparkSession, "terminus-features")
    train = assembled.where(F.col("split") == "train")
    model = LogisticRegression(featuresCol="features", labelCol="late", regParam=0.01).fit(train)
    scored = model.transform(assembled)
    return scored.select(
        *TRIP_KEY,
        *inputs,
        vector_to_array("probability")[1].alias("probability_late"),
        (F.col("prediction") == 1.0).alias("predicted_late"),
        (F.col("late") == 1.0).alias("late"),
        "split",
    )
