"""The station network formed by consecutive stops: connected parts, fastest timetabled
paths, and connections between trains that delays broke.

Graph work is iterative DataFrame joins over the network's edges (station pairs, a small
table that grows with the network, not with the data); each round's labels are
materialised durably to keep the plan short.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.schemas import TRIP_KEY
from railpulse.session import cut_lineage


def _materialise(df: DataFrame, spark, name: str, round_no: int) -> DataFrame:
    """Materialises an iteration's result durably, so each round's plan (and the
    recomputation after a lost executor) stays one round long."""
    return cut_lineage(df, spark, f"{name}-{round_no}")


def consecutive_stops(stops: DataFrame) -> DataFrame:
    """Pairs of a trip's stops at numbers k and k+1, with their schedules."""
    a = stops.select(
        *TRIP_KEY,
        F.col("code").alias("from_code"),
        F.col("stop_number").alias("k"),
        F.col("departure_scheduled").alias("dep"),
    )
    b = stops.select(
        *TRIP_KEY,
        F.col("code").alias("to_code"),
        (F.col("stop_number") - 1).alias("k"),
        F.col("arrival_scheduled").alias("arr"),
    )
    return a.join(b, [*TRIP_KEY, "k"])


def network_components(stops: DataFrame) -> DataFrame:
    """Each station code with the smallest code of its connected part and the part's size.

    Codes are linked when some trip has them at consecutive stop numbers. A trip's stops are
    numbered 1..n without gaps, so all codes of one trip are connected; the search therefore
    propagates labels over distinct stop lists (routes) instead of single links: each round,
    every route takes the smallest label of its codes and every code the smallest label of
    its routes. Whole routes merge in one round, so the number of rounds is the number of
    route-to-route hops, not the length of the longest line.
    """
    spark = stops.sparkSession
    routes = (
        stops.groupBy(*TRIP_KEY)
        .agg(F.array_sort(F.collect_set("code")).alias("codes"))
        .select("codes")
        .distinct()
        .withColumn("route", F.xxhash64("codes"))
    )
    members = cut_lineage(
        routes.select("route", F.explode("codes").alias("code")), spark, "network-members"
    )
    labels = members.select("code").distinct().withColumn("label", F.col("code"))
    labels = cut_lineage(labels, spark, "network-labels")
    for round_no in count(1):
        route_min = members.join(labels, "code").groupBy("route").agg(F.min("label").alias("offer"))
        best = members.join(route_min, "route").groupBy("code").agg(F.min("offer").alias("offer"))
        updated = labels.join(best, "code", "left").select(
            "code",
            F.least("label", F.coalesce("offer", "label")).alias("label"),
            (F.col("offer") < F.col("label")).alias("moved"),
        )
        updated = _materialise(updated, spark, "network-labels", round_no)
        changed = updated.where(F.col("moved")).limit(1).count()
        labels = updated.drop("moved")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        "code", F.col("label").alias("component"), "component_size"
    )


def timetabled_segments(stops: DataFrame) -> DataFrame:
    """Directed segments between consecutive stops with the fastest scheduled time (seconds)."""
    seg = consecutive_stops(stops).where(F.col("dep").isNotNull() & F.col("arr").isNotNull())
    seconds = F.unix_seconds("arr") - F.unix_seconds("dep")
    return seg.groupBy("from_code", "to_code").agg(F.min(seconds).alias("seconds"))


def busiest_station(stops: DataFrame) -> DataFrame:
    """One row: the code with the most trip stops (smallest code on ties)."""
    counts = stops.groupBy("code").agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("code"))).alias("m")).select(
        F.col("m.code").alias("code")
    )


def fastest_paths(stops: DataFrame) -> DataFrame:
    """Least scheduled in-train time from the busiest station to every reachable code.

    Bellman-Ford relaxation in integer seconds over the timetabled segments, at most one
    round per station; waiting between trains is not counted.
    """
    spark = stops.sparkSession
    stops = cut_lineage(stops.select(*TRIP_KEY, "code", "stop_number", "arrival_scheduled", "departure_scheduled"), spark, "paths-stops")
    segments = cut_lineage(timetabled_segments(stops), spark, "paths-segments")
    dist = busiest_station(stops).select("code", F.lit(0).cast("long").alias("seconds"))
    dist = cut_lineage(dist, spark, "paths-dist")
    n_codes = stops.select("code").distinct().count()
    for round_no in range(1, max(n_codes, 1) + 1):
        reached = segments.join(
            dist.withColumnRenamed("code", "from_code").withColumnRenamed("seconds", "d"), "from_code"
        )
        offers = reached.select(
            F.col("to_code").alias("code"), (F.col("d") + F.col("seconds")).alias("offer")
        ).groupBy("code").agg(F.min("offer").alias("offer"))
        updated = dist.join(offers, "code", "full_outer").select(
            "code",
            F.least(F.coalesce("seconds", "offer"), F.coalesce("offer", "seconds")).alias("seconds"),
            (F.col("seconds").isNull() | (F.col("offer") < F.col("seconds"))).alias("moved"),
        )
        updated = _materialise(updated, spark, "paths-dist", round_no)
        changed = updated.where(F.col("moved")).limit(1).count()
        dist = updated.drop("moved")
        if changed == 0:
            break
    return dist.select("code", (F.col("seconds") / F.lit(60.0)).alias("minutes"))


def missed_connections(
    series: DataFrame, min_transfer: int = 5, max_transfer: int = 60
) -> DataFrame:
    """Scheduled connections at a station that delays broke.

    An arriving row A and a departing row B of different trips at one station form a
    connection when B's scheduled departure is ``min_transfer`` to ``max_transfer`` minutes
    (inclusive) after A's scheduled arrival; it is missed when A's estimated arrival is later
    than B's estimated departure. This is a range join: A rows are bucketed by the hour of
    their scheduled arrival (each also offered to the following buckets the window reaches),
    B rows by the hour of their scheduled departure, and only same-station, same-bucket pairs
    are compared, never all pairs of a station.
    """
    bucket_seconds = 3600
    arrivals = series.where(
        F.col("arrival_scheduled").isNotNull() & F.col("arrival_eta").isNotNull()
    ).select(
        "station_code",
        F.col("train_id").alias("in_train_id"),
        F.col("train_instance_date").alias("in_date"),
        F.col("arrival_scheduled").alias("a_sched"),
        F.col("arrival_eta").alias("a_eta"),
        F.explode(
            F.sequence(
                F.floor(F.unix_seconds("arrival_scheduled") / bucket_seconds),
                F.floor((F.unix_seconds("arrival_scheduled") + max_transfer * 60) / bucket_seconds),
            )
        ).alias("bucket"),
    )
    departures = series.where(
        F.col("departure_scheduled").isNotNull() & F.col("departure_estimated").isNotNull()
    ).select(
        "station_code",
        F.col("train_id").alias("out_train_id"),
        F.col("train_instance_date").alias("out_date"),
        F.col("departure_scheduled").alias("b_sched"),
        F.col("departure_estimated").alias("b_est"),
        F.floor(F.unix_seconds("departure_scheduled") / bucket_seconds).alias("bucket"),
    )
    planned = F.unix_seconds("b_sched") - F.unix_seconds("a_sched")
    pairs = arrivals.join(departures, ["station_code", "bucket"]).where(
        (planned >= min_transfer * 60)
        & (planned <= max_transfer * 60)
        & ~((F.col("in_train_id") == F.col("out_train_id")) & (F.col("in_date") == F.col("out_date")))
        & (F.col("a_eta") > F.col("b_est"))
    )
    return pairs.select(
        "station_code",
        "in_train_id",
        "in_date",
        "out_train_id",
        "out_date",
        (planned / F.lit(60.0)).alias("planned_transfer_min"),
        ((F.unix_seconds("b_est") - F.unix_seconds("a_eta")) / F.lit(60.0)).alias("actual_transfer_min"),
    )
