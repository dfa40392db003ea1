"""Earliest arrivals between all stations, changing trains where needed.

Round n finds what can be reached with n rides. It goes on only from arrivals that the round before made
earlier, so there are as many rounds as the best journeys have rides, and one more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.schemas import TRIP_KEY
from railpulse.session import cut_lineage

TRANSFER_SECONDS = 300
LONGEST_SECONDS = 48 * 3600  # from the start of the travel date to the end of the journey


def _rides(boarded: DataFrame, lines: DataFrame) -> DataFrame:
    """Earliest arrival at each stop after one of the boardings (day, from_code, trip, number, leaves)."""
    day_trip = boarded.groupBy("day", "from_code", *TRIP_KEY).agg(F.collect_set(F.struct("number", "leaves")).alias("boardings"))
    later = F.filter(
        "line",
        lambda s: F.exists("boardings", lambda b: (b["number"] < s["number"]) & (b["leaves"] <= s["arrives"])),
    )
    return (
        day_trip.join(lines, TRIP_KEY)
        .select("day", "from_code", F.explode(later).alias("s"))
        .where(F.col("s.arrives") <= F.col("day") * 86400 + LONGEST_SECONDS)
        .groupBy("day", "from_code", F.col("s.code").alias("to_code"))
        .agg(F.min("s.arrives").alias("arrives"))
    )


def earliest_arrivals(stops: DataFrame) -> DataFrame:
    """(travel_date, from_code, to_code, arrives_at, n_changes) for every two stations that a journey joins.

    ``stops`` are trips' numbered stops with their schedule. A change takes five minutes at least. The travel
    date is that of the first boarding (UTC) and the journey ends within 48 hours of its start. Boardings are
    looked up by station and day, so a busy station's departures are spread over the days.
    """
    spark = stops.sparkSession
    times = stops.select(
        *TRIP_KEY,
        "code",
        F.col("stop_number").alias("number"),
        F.unix_seconds("arrival_scheduled").alias("arrives"),
        F.unix_seconds("departure_scheduled").alias("leaves"),
    )
    times = cut_lineage(times, spark, "journey-stops")
    arrivals = times.where("arrives IS NOT NULL").groupBy(*TRIP_KEY)
    lines = arrivals.agg(F.collect_list(F.struct("number", "code", "arrives")).alias("line"))
    departures = times.where("leaves IS NOT NULL").select(
        *TRIP_KEY, "code", "number", "leaves", F.floor(F.col("leaves") / 86400).alias("leaves_on")
    )
    boarded = departures.withColumn("day", F.col("leaves_on")).withColumn("from_code", F.col("code"))
    best, changes = None, 0
    while True:
        found = _rides(boarded, lines).withColumn("n_changes", F.lit(changes))
        if best is not None:
            known = best.select("day", "from_code", "to_code", F.col("arrives").alias("known"))
            found = found.join(known, ["day", "from_code", "to_code"], "left").where("known IS NULL OR arrives < known").drop("known")
        found = cut_lineage(found, spark, f"journeys-{changes}")
        if found.isEmpty():
            break
        if best is None:
            best = found
        else:
            kept = best.join(found, ["day", "from_code", "to_code"], "left_anti")
            best = cut_lineage(kept.unionByName(found), spark, f"best-{changes}")
        days = F.sequence(F.floor(F.col("arrives") / 86400), F.col("day") + LONGEST_SECONDS // 86400)
        ready = found.select("day", "from_code", F.col("to_code").alias("code"), "arrives", F.explode(days).alias("leaves_on"))
        boarded = ready.join(departures, ["code", "leaves_on"]).where(F.col("leaves") >= F.col("arrives") + TRANSFER_SECONDS)
        changes += 1
    if best is None:
        best = found
    return best.where("from_code <> to_code").select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("travel_date"),
        "from_code",
        "to_code",
        F.timestamp_seconds("arrives").alias("arrives_at"),
        F.col("n_changes").cast("int").alias("n_changes"),
    )
