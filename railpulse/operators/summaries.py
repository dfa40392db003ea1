"""Delay quantiles for any period from stored daily summaries.

Each station and service date has one quantile sketch. Sketches can be merged, so a period is answered
from its days' sketches without reading a single arrival again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.sources.warehouse import Warehouse

TABLE = "station_delay_summaries"
SKETCH_SIZE = 1600  # ranks are then off by about 0.2 %; up to so many values are kept exactly
PERIOD_DAYS = 7


def daily_summaries(series: DataFrame) -> DataFrame:
    """(train_instance_date, station_code, n, delays): a sketch of the known delays of each station and date."""
    return series.where("delay_minutes IS NOT NULL").groupBy("train_instance_date", "station_code").agg(
        F.count("*").alias("n"), F.kll_sketch_agg_double("delay_minutes", F.lit(SKETCH_SIZE)).alias("delays")
    )


def store_summaries(wh: Warehouse, series: DataFrame) -> None:
    """Replaces the stored summaries of the dates in ``series``, which has all arrivals of each of them."""
    wh.write("marts", TABLE, daily_summaries(series), whole=wh.read("marts", TABLE) is None)


def rolling_quantiles(summaries: DataFrame, days: int = PERIOD_DAYS) -> DataFrame:
    """Median and 90th percentile per station over the ``days`` up to each date that has arrivals there."""
    covered = F.sequence("train_instance_date", F.date_add("train_instance_date", days - 1))
    merged = (
        summaries.withColumn("until", F.explode(covered))
        .groupBy("station_code", "until")
        .agg(
            F.max(F.col("until") == F.col("train_instance_date")).alias("has_arrivals"),
            F.sum("n").alias("n"),
            F.kll_merge_agg_double("delays", F.lit(SKETCH_SIZE)).alias("delays"),
        )
    )
    return merged.where("has_arrivals").select(
        "station_code",
        F.col("until").alias("train_instance_date"),
        "n",
        F.kll_sketch_get_quantile_double("delays", F.lit(0.5)).alias("p50"),
        F.kll_sketch_get_quantile_double("delays", F.lit(0.9)).alias("p90"),
    )
