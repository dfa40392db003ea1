"""The learned forecasts, measured on trips held out from fitting."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from railpulse import queries
from tests.conftest import data_root


def test_arrival_forecast_beats_constant_on_held_out_trips(spark, sf_medium):
    scored = queries.arrival_delay_forecast(spark, sf_medium).where(
        F.col("actual_delay_min").isNotNull()
    )
    train_mean = scored.where(F.col("split") == "train").agg(F.avg("actual_delay_min")).collect()[0][0]
    test = scored.where(F.col("split") == "test")
    row = test.agg(
        F.avg(F.abs(F.col("predicted_delay_min") - F.col("actual_delay_min"))).alias("model"),
        F.avg(F.abs(F.lit(train_mean) - F.col("actual_delay_min"))).alias("constant"),
        F.count(F.lit(1)).alias("n"),
    ).collect()[0]
    assert row.n > 0
    assert row.model < row.constant


def test_every_upcoming_observation_is_scored(spark, sf_small):
    scored = queries.arrival_delay_forecast(spark, sf_small)
    obs = queries.stop_observations(spark, sf_small).where(
        ~F.col("eta").eqNullSafe(F.lit("ARR"))
        & F.col("arrival_eta").isNotNull()
        & F.col("arrival_scheduled").isNotNull()
    )
    assert scored.count() == obs.count()
    assert scored.where(F.col("predicted_delay_min").isNull()).count() == 0


def test_terminus_classifier_on_held_out_trips(spark):
    sf = os.path.join(data_root(), "sf0.1")
    scored = queries.terminus_lateness_classifier(spark, sf)
    test = scored.where(F.col("split") == "test")
    row = test.agg(
        F.avg((F.col("predicted_late") == F.col("late")).cast("double")).alias("accuracy"),
        F.avg(F.col("late").cast("double")).alias("late_share"),
        F.count(F.lit(1)).alias("n"),
    ).collect()[0]
    assert row.n > 0
    majority = max(row.late_share, 1 - row.late_share)
    assert row.accuracy >= majority
