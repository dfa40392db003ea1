"""Fills polls that never landed from the raw responses that the collector kept."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.functions.time import parse_poll_label
from railpulse.operators import marts
from railpulse.operators.observations import stop_observations
from railpulse.sources.payloads import normalize, parse_payloads, stamp


def quarantine(payloads: DataFrame, feed: str) -> DataFrame:
    """The responses that cannot be used, whole, with the reason."""
    stamped = stamp(parse_payloads(payloads), feed).withColumn(
        "reason", F.coalesce("reason", F.when(F.col("collected_at_t").isNull(), "bad_label"))
    )
    return stamped.where("reason IS NOT NULL").select(*payloads.columns, "reason")


def missing_records(records: DataFrame, payloads: DataFrame, feed: str) -> DataFrame:
    """Records of the usable responses whose poll time no landed record has.

    Once they have been added to the records there is nothing left to fill.
    """
    landed = records.select(parse_poll_label("collected_at").alias("collected_at_t")).distinct()
    absent = stamp(payloads, feed).where("collected_at_t IS NOT NULL").join(landed, "collected_at_t", "left_anti")
    labels = absent.select("file_name", "collected_at")
    return normalize(absent.select(*payloads.columns)).join(labels, "file_name").select(*records.columns)


def backfilled_delays(records: DataFrame, added: DataFrame) -> DataFrame:
    """The stop delays over landed and added records together, stop numbers included.

    ``backfilled`` tells whether the observation that a stop keeps comes from an added record.
    """
    series = marts.stop_delay_series(marts.fact_rows(stop_observations(records.unionByName(added))))
    polls = added.select(parse_poll_label("collected_at").alias("collected_at")).distinct()
    return series.join(polls.withColumn("added", F.lit(True)), "collected_at", "left").select(
        "train_id",
        "train_instance_date",
        "stop_number",
        "station_code",
        "collected_at",
        "delay_minutes",
        F.col("added").isNotNull().alias("backfilled"),
    )
