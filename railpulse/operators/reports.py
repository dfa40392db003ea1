"""Punctuality reports on top of the delay marts.

They answer the feed's three questions: how often trains are late, which routes are worst,
and how bad delays are per station, plus the trends and breakdowns around them. "Late"
means a delay above ``threshold`` minutes (default 5). NULL delays are left out.

All reports are single aggregations over the marts, whose grain is one row per trip and
stop; they are partially aggregated before any shuffle. Averages are exact sums over
counts. Approximate variants use mergeable sketches (theta sketches for distinct counts,
Greenwald-Khanna quantiles) whose memory does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.functions.delays import minutes_between
from railpulse.schemas import TRIP_KEY

LATE_MINUTES = 5.0


def _late(col: str, threshold: float) -> F.Column:
    return F.col(col) > F.lit(threshold)


def _rate(num: str, den: str) -> F.Column:
    return F.when(F.col(den) > 0, F.col(num) / F.col(den))


def punctuality(trips: DataFrame, by: list[str], threshold: float = LATE_MINUTES) -> DataFrame:
    """Trip count, late count, late rate and mean delay per group of trip delays."""
    agg = trips.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.count_if(_late("delay_minutes", threshold)).alias("n_late"),
        F.avg("delay_minutes").alias("avg_delay"),
        F.max("delay_minutes").alias("max_delay"),
    )
    return agg.withColumn("late_rate", _rate("n_late", "n_trips"))


def delay_rate(trips: DataFrame, threshold: float = LATE_MINUTES) -> DataFrame:
    """How often trains are late: one row with trips, late trips and the late rate."""
    one = trips.agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.count_if(_late("delay_minutes", threshold)).alias("n_late"),
    )
    return one.select("n_trips", "n_late", _rate("n_late", "n_trips").alias("late_rate"))


def delay_rate_by_date(trips: DataFrame, threshold: float = LATE_MINUTES) -> DataFrame:
    """Daily trend: trips, late trips, late rate and mean delay per service date."""
    return punctuality(trips, ["train_instance_date"], threshold).select(
        "train_instance_date", "n_trips", "n_late", "late_rate", "avg_delay"
    )


def delay_rate_by_weekday(trips: DataFrame, threshold: float = LATE_MINUTES) -> DataFrame:
    """Punctuality by English weekday name of the service date."""
    named = trips.withColumn("day_of_week", F.date_format("train_instance_date", "EEEE"))
    return punctuality(named, ["day_of_week"], threshold).select(
        "day_of_week", "n_trips", "n_late", "late_rate", "avg_delay"
    )


def train_punctuality(trips: DataFrame, threshold: float = LATE_MINUTES) -> DataFrame:
    """Punctuality of each train number over all its trips."""
    return punctuality(trips, ["train_id"], threshold).select(
        "train_id", "n_trips", "n_late", "late_rate", "avg_delay", "max_delay"
    )


def top_ranked(df: DataFrame, order: list[F.Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based ``rank``.

    The top-k is taken with ``orderBy().limit()``, which Spark runs as a per-partition
    top-k followed by a merge of k rows per partition, never a global sort of all groups.
    """
    top = df.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.withColumn("rank", rank)


def worst_routes(trips: DataFrame, k: int = 10, threshold: float = LATE_MINUTES) -> DataFrame:
    """The ``k`` endpoint pairs with the highest mean trip delay (ties by names, NULL first)."""
    routes = punctuality(trips, ["departing_location", "final_arrival_destination"], threshold)
    order = [
        F.col("avg_delay").desc(),
        F.col("departing_location").asc_nulls_first(),
        F.col("final_arrival_destination").asc_nulls_first(),
    ]
    return top_ranked(routes, order, k).select(
        "rank",
        "departing_location",
        "final_arrival_destination",
        "n_trips",
        "avg_delay",
        "n_late",
        "late_rate",
    )


def _arrivals(series: DataFrame) -> DataFrame:
    return series.where(F.col("delay_minutes").isNotNull())


def station_delays(
    series: DataFrame, stations: DataFrame, threshold: float = LATE_MINUTES
) -> DataFrame:
    """Per station: arrivals, mean and worst delay, mean delay gained, late count and rate."""
    per_code = _arrivals(series).groupBy("station_code").agg(
        F.count(F.lit(1)).alias("n_arrivals"),
        F.avg("delay_minutes").alias("avg_delay"),
        F.max("delay_minutes").alias("max_delay"),
        F.avg("delay_diff_minutes").alias("avg_delay_gained"),
        F.count_if(_late("delay_minutes", threshold)).alias("n_late"),
    )
    names = stations.select(F.col("code").alias("station_code"), "station")
    return (
        per_code.join(names, "station_code", "left")
        .withColumn("late_rate", _rate("n_late", "n_arrivals"))
        .select(
            "station_code",
            "station",
            "n_arrivals",
            "avg_delay",
            "max_delay",
            "avg_delay_gained",
            "n_late",
            "late_rate",
        )
    )


def hourly_delay_profile(series: DataFrame, threshold: float = LATE_MINUTES) -> DataFrame:
    """Arrival delay by UTC hour of the scheduled arrival."""
    hour = F.hour(F.to_utc_timestamp("arrival_scheduled", F.current_timezone()))
    agg = (
        _arrivals(series)
        .withColumn("hour_utc", hour.cast("int"))
        .groupBy("hour_utc")
        .agg(
            F.count(F.lit(1)).alias("n_arrivals"),
            F.avg("delay_minutes").alias("avg_delay"),
            F.count_if(_late("delay_minutes", threshold)).alias("n_late"),
        )
    )
    return agg.withColumn("late_rate", _rate("n_late", "n_arrivals"))


def route_hour_delays(series: DataFrame, trips: DataFrame) -> DataFrame:
    """Mean arrival delay and delay gained per route and UTC hour of the scheduled arrival."""
    routes = trips.select(*TRIP_KEY, "departing_location", "final_arrival_destination")
    hour = F.hour(F.to_utc_timestamp("arrival_scheduled", F.current_timezone())).cast("int")
    return (
        _arrivals(series)
        .join(routes, TRIP_KEY)
        .groupBy("departing_location", "final_arrival_destination", hour.alias("hour_utc"))
        .agg(
            F.count(F.lit(1)).alias("n_arrivals"),
            F.avg("delay_minutes").alias("avg_delay"),
            F.avg("delay_diff_minutes").alias("avg_delay_gained"),
        )
    )


def dwell_overruns(series: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Per station and UTC hour: stops that took over ``threshold`` minutes longer than planned."""
    dwell = minutes_between("arrival_eta", "departure_estimated")
    planned = minutes_between("arrival_scheduled", "departure_scheduled")
    hour = F.hour(F.to_utc_timestamp("arrival_scheduled", F.current_timezone())).cast("int")
    rows = series.select("station_code", hour.alias("hour_utc"), (dwell - planned).alias("overrun"))
    over = F.when(F.col("overrun") > threshold, F.col("overrun"))
    return (
        rows.where("overrun IS NOT NULL")
        .groupBy("station_code", "hour_utc")
        .agg(
            F.count(F.lit(1)).alias("n_stops"),
            F.count(over).alias("n_overruns"),
            F.avg(over).alias("avg_overrun"),
            F.max(over).alias("max_overrun"),
        )
        .where("n_overruns > 0")
    )


def delay_distribution(trips: DataFrame, width: int = 5) -> DataFrame:
    """Trip delays in ``width``-minute bins; ``bin_start`` is the bin's lower bound."""
    start = (F.floor(F.col("delay_minutes") / F.lit(float(width))) * F.lit(width)).cast("int")
    return trips.groupBy(start.alias("bin_start")).agg(F.count(F.lit(1)).alias("n_trips"))


def segments(series: DataFrame) -> DataFrame:
    """Delay gained on each segment between consecutive reached stops of a trip.

    The segment runs from the code of the trip's reached stop with the next lower number;
    rows whose delay or previous delay is NULL are left out.
    """
    by_trip = Window.partitionBy(*TRIP_KEY).orderBy("stop_number")
    return (
        series.withColumn("from_code", F.lag("station_code").over(by_trip))
        .where(
            F.col("delay_minutes").isNotNull() & F.col("previous_delay_minutes").isNotNull()
        )
        .select(
            *TRIP_KEY,
            "from_code",
            F.col("station_code").alias("to_code"),
            F.col("delay_diff_minutes").alias("gained"),
        )
    )


def segment_delay_gained(series: DataFrame) -> DataFrame:
    """Where time is lost: runs, mean and worst delay gained per segment."""
    return segments(series).groupBy("from_code", "to_code").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.avg("gained").alias("avg_gained"),
        F.max("gained").alias("max_gained"),
    )


def worst_segments(series: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` segments with the highest mean delay gained (ties by codes)."""
    per = segment_delay_gained(series)
    order = [F.col("avg_gained").desc(), F.col("from_code").asc(), F.col("to_code").asc()]
    return top_ranked(per, order, k).select("rank", "from_code", "to_code", "n_runs", "avg_gained")


def last_stop_numbers(stops: DataFrame) -> DataFrame:
    """Each trip's highest stop number in its numbered stop list."""
    return stops.groupBy(*TRIP_KEY).agg(F.max("stop_number").alias("last_stop"))


def terminus_punctuality(
    series: DataFrame, stops: DataFrame, threshold: float = LATE_MINUTES
) -> DataFrame:
    """Arrival delay at the final stop for trips that reached it, and whether it was on time."""
    at_end = series.join(last_stop_numbers(stops), TRIP_KEY).where(
        (F.col("stop_number") == F.col("last_stop")) & F.col("delay_minutes").isNotNull()
    )
    return at_end.select(
        *TRIP_KEY,
        F.col("station_code").alias("terminus_code"),
        "delay_minutes",
        (F.col("delay_minutes") <= F.lit(threshold)).alias("on_time"),
    )


def origin_departure_delays(series: DataFrame, threshold: float = LATE_MINUTES) -> DataFrame:
    """Departure delays at each trip's first stop, per origin station."""
    origins = series.where(
        (F.col("stop_number") == 1)
        & F.col("departure_estimated").isNotNull()
        & F.col("departure_scheduled").isNotNull()
    ).withColumn("dep_delay", minutes_between("departure_scheduled", "departure_estimated"))
    agg = origins.groupBy("station_code").agg(
        F.count(F.lit(1)).alias("n_departures"),
        F.avg("dep_delay").alias("avg_departure_delay"),
        F.count_if(_late("dep_delay", threshold)).alias("n_late"),
    )
    return agg.withColumn("late_rate", _rate("n_late", "n_departures"))


def dwell_times(series: DataFrame) -> DataFrame:
    """Time spent at each station (estimated departure minus arrival) against the timetable."""
    rows = series.where(
        F.col("arrival_eta").isNotNull()
        & F.col("departure_estimated").isNotNull()
        & F.col("arrival_scheduled").isNotNull()
        & F.col("departure_scheduled").isNotNull()
    ).select(
        "station_code",
        minutes_between("arrival_eta", "departure_estimated").alias("dwell"),
        minutes_between("arrival_scheduled", "departure_scheduled").alias("scheduled_dwell"),
    )
    return rows.groupBy("station_code").agg(
        F.count(F.lit(1)).alias("n_stops"),
        F.avg("dwell").alias("avg_dwell"),
        F.max("dwell").alias("max_dwell"),
        F.avg("scheduled_dwell").alias("avg_scheduled_dwell"),
    )


def trip_travel_times(series: DataFrame, stops: DataFrame) -> DataFrame:
    """End-to-end scheduled and actual travel time of trips seen leaving and reaching the end."""
    ends = series.join(last_stop_numbers(stops), TRIP_KEY)
    per_trip = ends.groupBy(*TRIP_KEY).agg(
        F.max_by(
            F.struct("departure_estimated", "departure_scheduled"), F.col("stop_number") == 1
        ).alias("first"),
        F.max(F.when(F.col("stop_number") == 1, 1)).alias("has_first"),
        F.max_by(
            F.struct("arrival_eta", "arrival_scheduled"),
            F.col("stop_number") == F.col("last_stop"),
        ).alias("last"),
        F.max(F.when(F.col("stop_number") == F.col("last_stop"), 1)).alias("has_last"),
    )
    done = per_trip.where(
        (F.col("has_first") == 1)
        & (F.col("has_last") == 1)
        & F.col("first.departure_estimated").isNotNull()
        & F.col("first.departure_scheduled").isNotNull()
        & F.col("last.arrival_eta").isNotNull()
        & F.col("last.arrival_scheduled").isNotNull()
    )
    return done.select(
        *TRIP_KEY,
        minutes_between("first.departure_scheduled", "last.arrival_scheduled").alias(
            "scheduled_minutes"
        ),
        minutes_between("first.departure_estimated", "last.arrival_eta").alias("actual_minutes"),
    ).withColumn("lost_minutes", F.col("actual_minutes") - F.col("scheduled_minutes"))


# --- approximate reports --------------------------------------------------------------------

QUANTILE_ACCURACY = 10_000


def approx_station_delay_quantiles(series: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of arrival delay per station.

    ``percentile_approx`` keeps a bounded summary per group (rank error at most n/10,000).
    """
    q = F.percentile_approx("delay_minutes", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = _arrivals(series).groupBy("station_code").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    )
    return agg.select(
        "station_code",
        "n",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def approx_route_delay_quantiles(trips: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of trip delay per route."""
    q = F.percentile_approx("delay_minutes", [0.5, 0.9], QUANTILE_ACCURACY)
    agg = trips.groupBy("departing_location", "final_arrival_destination").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    )
    return agg.select(
        "departing_location",
        "final_arrival_destination",
        "n",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
    )


def approx_distinct_trips_per_day(parsed: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Approximate distinct trips per service date, with the exact number of valid records.

    ``parsed`` holds records with their parsed poll time and service date, repeats included
    (see :func:`railpulse.operators.observations.parsed_records`); invalid ones are skipped.

    A theta sketch per date: exact below 2^lg_nom_entries distinct trips, and about 0.8%
    relative standard error above, in fixed memory per group.
    """
    valid = parsed.where(
        F.col("collected_at_t").isNotNull() & F.col("train_instance_date").isNotNull()
    )
    agg = valid.groupBy("train_instance_date").agg(
        F.theta_sketch_agg(F.col("train_id"), lg_nom_entries).alias("sketch"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return agg.select(
        "train_instance_date",
        F.round(F.theta_sketch_estimate("sketch")).cast("bigint").alias("approx_trips"),
        "n_rows",
    )


def punctuality_totals(series: DataFrame, trips: DataFrame, threshold: float = LATE_MINUTES) -> DataFrame:
    """Arrivals, late ones and the mean delay by route, weekday and hour, with all totals and subtotals.

    ``by_route``, ``by_weekday`` and ``by_hour`` say what a row is split by. Unknown endpoints form
    routes of their own, which these flags tell from totals. All eight groupings come from one pass.
    """
    routes = trips.select(*TRIP_KEY, F.struct("departing_location", "final_arrival_destination").alias("route"))
    rows = _arrivals(series).join(routes, TRIP_KEY).select(
        "route",
        F.date_format("train_instance_date", "EEEE").alias("day_of_week"),
        F.hour(F.to_utc_timestamp("arrival_scheduled", F.current_timezone())).alias("hour_utc"),
        "delay_minutes",
    )
    return rows.cube("route", "day_of_week", "hour_utc").agg(
        (F.grouping("route") == 0).alias("by_route"),
        (F.grouping("day_of_week") == 0).alias("by_weekday"),
        (F.grouping("hour_utc") == 0).alias("by_hour"),
        F.count("*").alias("n_arrivals"),
        F.count_if(_late("delay_minutes", threshold)).alias("n_late"),
        F.avg("delay_minutes").alias("avg_delay"),
    ).where("n_arrivals > 0").select(
        "by_route", "by_weekday", "by_hour", "route.departing_location", "route.final_arrival_destination",
        "day_of_week", "hour_utc", "n_arrivals", "n_late", "avg_delay",
    )
