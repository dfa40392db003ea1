"""Ready-to-run jobs over a data folder holding the feed's tables.

Each function takes a session and the folder that holds ``snapshot_records.parquet``,
``lake_files.parquet`` and ``feed_payloads.parquet``, and returns the job's result as a
DataFrame (nothing is collected). They are thin: the work lives in :mod:`railpulse.operators`,
:mod:`railpulse.sources`, :mod:`railpulse.plans` and :mod:`railpulse.streaming`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.operators import (
    causes,
    forecast,
    history,
    journeys,
    marts,
    network,
    observations,
    periods,
    reports,
    restatements,
    star,
    stop_order,
    summaries,
)
from railpulse.sources import lake, payloads
from railpulse.sources.fields import landed_fields
from railpulse.plans import archive, backfill
from railpulse.plans.collect import collect_payloads
from railpulse.plans.refresh import load_staging, merge_core, rebuild_marts
from railpulse.schemas import STAR_TABLES, TRIP_KEY
from railpulse.session import scratch_path
from railpulse.sources.snapshots import read_snapshot_records, read_table
from railpulse.sources.warehouse import Warehouse


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_snapshot_records(spark, data_dir)


def _batch(spark: SparkSession, data_dir: str) -> star.StarBatch:
    return star.star_schema(_records(spark, data_dir))


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.stop_delay_series(marts.fact_rows(_batch(spark, data_dir).observations))


# --- flattening and the star schema -------------------------------------------------------


def stop_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per train, stop element and poll, with the stop's number in its trip."""
    return _batch(spark, data_dir).observations.select(*observations.OBSERVATION_COLUMNS)


def trip_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip's distinct stops with their chosen schedule, station name and stop number."""
    elements = _batch(spark, data_dir).elements
    return observations.trip_stops(elements, with_station=True).select(
        "train_id",
        "train_instance_date",
        "code",
        "station",
        "arrival_scheduled",
        "departure_scheduled",
        "stop_number",
    )


def _staged(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Replaces one staging table by that of all records and reads it back."""
    wh = Warehouse(spark, scratch_path(spark, "staging"))
    wh.write_staging(name, _batch(spark, data_dir).tables[name])
    return wh.read_staging(name)


def train_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return _staged(spark, data_dir, "train_dim")


def station_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return _staged(spark, data_dir, "station_dim")


def time_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return _staged(spark, data_dir, "train_time_dim")


def route_stop_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return _staged(spark, data_dir, "route_stop_dim").select(
        "train_id", "station_code", "stop_number"
    )


def position_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return _staged(spark, data_dir, "train_position_fact").select(
        "train_id",
        "train_instance_date",
        "stop_number",
        "collected_at_t",
        "latitude",
        "longitude",
        "speed",
        "direction",
    )


TIME_FACT_COLUMNS = [
    "train_id",
    "train_instance_date",
    "stop_number",
    "collected_at",
    "code",
    "arrived",
    "departed",
    "estimated",
    "scheduled",
    "eta",
    "diff",
    "diffMin",
    "departure_estimated",
    "departure_scheduled",
    "arrival_eta",
    "arrival_scheduled",
]


def time_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return _staged(spark, data_dir, "train_time_fact").select(*TIME_FACT_COLUMNS)


def record_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The time fact's three surrogate keys beside its natural key."""
    return _batch(spark, data_dir).tables["train_time_fact"].select(
        "train_id",
        "train_instance_date",
        "stop_number",
        "collected_at",
        "train_instance_id",
        "train_stop_id",
        "train_stop_record_id",
    )


def preview_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = _batch(spark, data_dir).tables["train_time_fact"]
    return star.preview_fact(fact).select(
        "train_id",
        "train_instance_date",
        "stop_number",
        "collected_at",
        "code",
        "eta",
        "arrival_eta",
        "arrival_scheduled",
    )


def cast_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    return observations.stop_time_texts(_records(spark, data_dir))


def parse_collected_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return observations.poll_labels(_records(spark, data_dir))


def record_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return observations.record_rejects(_records(spark, data_dir))


# --- marts --------------------------------------------------------------------------------


def _stored_mart(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Writes a mart in its stored order and reads it back."""
    wh = Warehouse(spark, scratch_path(spark, "marts"))
    wh.write("marts", name, rows)
    return wh.read("marts", name)


def stop_delay_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_mart(spark, "time_series_train", _series(spark, data_dir))


def trip_last_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    batch = _batch(spark, data_dir)
    series = marts.stop_delay_series(marts.fact_rows(batch.observations))
    trips = marts.trip_last_stop(series, batch.tables["train_dim"]).select(*marts.TRIP_MART_COLUMNS)
    return _stored_mart(spark, "on_time_train_instance", trips)


def trip_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trip: the delay at its furthest reached stop, NULL where unknown, and its endpoints."""
    batch = _batch(spark, data_dir)
    series = marts.stop_delay_series(marts.fact_rows(batch.observations))
    return marts.trip_last_stop(series, batch.tables["train_dim"]).select(
        "train_id",
        "train_instance_date",
        "stop_number",
        "station_code",
        "arrival_eta",
        "arrival_scheduled",
        "delay_minutes",
        "departing_location",
        "final_arrival_destination",
    )


def _known_trip_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_delays(spark, data_dir).where("delay_minutes IS NOT NULL")


def route_hour_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean arrival delay per route and UTC hour: when each route loses time."""
    batch = _batch(spark, data_dir)
    series = marts.stop_delay_series(marts.fact_rows(batch.observations))
    return reports.route_hour_delays(series, marts.trip_last_stop(series, batch.tables["train_dim"]))


def _regional(spark: SparkSession, data_dir: str) -> star.StarBatch:
    return star.star_schema(read_table(spark, data_dir, "regional_records"))


def _regional_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.stop_delay_series(marts.fact_rows(_regional(spark, data_dir).observations))


def station_dwell_overruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stops at which trains of the regional feed stayed over five minutes too long."""
    return reports.dwell_overruns(_regional_series(spark, data_dir))


# --- punctuality reports ------------------------------------------------------------------


def delay_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.delay_rate(_known_trip_delays(spark, data_dir))


def worst_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.worst_routes(_known_trip_delays(spark, data_dir))


def station_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    batch = _batch(spark, data_dir)
    series = marts.stop_delay_series(marts.fact_rows(batch.observations))
    return reports.station_delays(series, batch.tables["station_dim"])


def delay_rate_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.delay_rate_by_date(_known_trip_delays(spark, data_dir))


def delay_rate_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.delay_rate_by_weekday(_known_trip_delays(spark, data_dir))


def train_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.train_punctuality(_known_trip_delays(spark, data_dir))


def hourly_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hourly_delay_profile(_series(spark, data_dir))


def delay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.delay_distribution(_known_trip_delays(spark, data_dir))


def segment_delay_gained(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.segment_delay_gained(_series(spark, data_dir))


def worst_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.worst_segments(_series(spark, data_dir))


def terminus_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    batch = _batch(spark, data_dir)
    series = marts.stop_delay_series(marts.fact_rows(batch.observations))
    return reports.terminus_punctuality(series, batch.stops)


def origin_departure_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.origin_departure_delays(_series(spark, data_dir))


def dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dwell_times(_series(spark, data_dir))


def trip_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    batch = _batch(spark, data_dir)
    series = marts.stop_delay_series(marts.fact_rows(batch.observations))
    return reports.trip_travel_times(series, batch.stops)


def approx_station_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_station_delay_quantiles(_series(spark, data_dir))


def approx_route_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_route_delay_quantiles(_known_trip_delays(spark, data_dir))


def approx_distinct_trips_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_distinct_trips_per_day(
        observations.parsed_records(_records(spark, data_dir))
    )


# --- data quality -------------------------------------------------------------------------


# --- landing folder and raw responses ----------------------------------------------------


def _lake(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lake_files")


def _payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_payloads")


def new_lake_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return lake.new_lake_files(_lake(spark, data_dir))


def landing_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return lake.landing_lag(_lake(spark, data_dir))


def archive_consumed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The moves that archive every waiting snapshot file (the plan; nothing is moved here)."""
    return lake.archive_plan(_lake(spark, data_dir)).select("object_id", "from_path", "to_path")


def snapshot_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.stamp(_payloads(spark, data_dir)).select(
        "file_name", "collected_at", "collected_at_t"
    )


def payload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.payload_rejects(_payloads(spark, data_dir))


def snapshot_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.normalized_summary(_payloads(spark, data_dir))


# --- staging load -------------------------------------------------------------------------


def load_staging_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads all snapshot records as one batch into fresh staging tables; returns row counts.

    The tables go to a new folder under the session's checkpoint folder.
    """
    root = scratch_path(spark, "staging")
    wh = Warehouse(spark, root)
    load_staging(wh, _records(spark, data_dir), f"{root}/_work")
    return wh.count_rows("staging", STAR_TABLES)


def compact_snapshot_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives the landed records by poll date, in few files; returns what each date holds."""
    wh = Warehouse(spark, scratch_path(spark, "archive"))
    archive.archive_records(wh, _records(spark, data_dir))
    return archive.archive_summary(wh)


def backfill_missed_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop delays of the regional feed after filling its outages from kept raw responses."""
    records = read_table(spark, data_dir, "regional_records")
    responses = read_table(spark, data_dir, "regional_payloads")
    root = scratch_path(spark, "backfill")
    backfill.quarantine(responses, "regionalfeed").write.parquet(f"{root}/quarantine")
    backfill.missing_records(records, responses, "regionalfeed").write.parquet(f"{root}/records")
    return backfill.backfilled_delays(records, spark.read.parquet(f"{root}/records"))


def train_route_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods in which each train of the regional feed ran between the same endpoints."""
    return history.train_route_history(read_table(spark, data_dir, "regional_records"))


def route_change_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each regional train's punctuality by route period; trips are stored with the route they ran."""
    periods_ = train_route_history(spark, data_dir)
    trips = marts.last_reached_stops(_regional_series(spark, data_dir))
    stored = _stored_mart(spark, "trip_routes", history.delays_by_route(trips, periods_))
    return history.route_change_effect(periods_, stored)


def land_whole_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lands the regional feed's kept responses whole; returns the fields and types in each file."""
    root = scratch_path(spark, "whole-records")
    responses = read_table(spark, data_dir, "regional_payloads")
    collect_payloads(responses, f"{root}/lake", f"{root}/quarantine", "regionalfeed")
    return landed_fields(spark, f"{root}/lake")


# --- the regional feed in depth -------------------------------------------------------------


def train_stop_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stop order for each regional train, merged from all its trips."""
    return stop_order.train_stop_order(_regional(spark, data_dir).stops)


def delay_first_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where and on which train each late arrival's delay began."""
    return causes.first_causes(_regional_series(spark, data_dir))


def rolling_station_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay quantiles per station over the last seven days, from stored daily summaries."""
    wh = Warehouse(spark, scratch_path(spark, "summaries"))
    summaries.store_summaries(wh, _regional_series(spark, data_dir))
    return summaries.rolling_quantiles(wh.read("marts", summaries.TABLE))


def punctuality_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steady periods in each regional train's punctuality."""
    return periods.punctuality_periods(marts.last_reached_stops(_regional_series(spark, data_dir)))


def punctuality_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional arrivals by route, weekday and hour with all totals."""
    batch = _regional(spark, data_dir)
    series = marts.stop_delay_series(marts.fact_rows(batch.observations))
    return reports.punctuality_totals(series, marts.trip_last_stop(series, batch.tables["train_dim"]))


def journeys_with_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest arrival between all stations of the regional feed on each date, with changes of train."""
    return journeys.earliest_arrivals(_regional(spark, data_dir).stops)


def delay_rate_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each day's late rate changed as files landed late."""
    return restatements.delay_rate_restatements(_records(spark, data_dir), _lake(spark, data_dir))


# --- station network ------------------------------------------------------------------------


def station_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.network_components(_batch(spark, data_dir).stops)


def fastest_scheduled_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.fastest_paths(_batch(spark, data_dir).stops)


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.missed_connections(_series(spark, data_dir))


def reshape_feed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lands each accepted raw response as a snapshot file (in a fresh folder under the
    checkpoint root) and quarantines the rest; returns the status of every response."""
    root = scratch_path(spark, "collect")
    return collect_payloads(_payloads(spark, data_dir), f"{root}/lake", f"{root}/quarantine")


# --- forecasts ----------------------------------------------------------------------------


def arrival_delay_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    batch = _batch(spark, data_dir)
    series = marts.stop_delay_series(marts.fact_rows(batch.observations))
    return forecast.arrival_delay_forecast(batch.observations, series)


def terminus_lateness_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    batch = _batch(spark, data_dir)
    series = marts.stop_delay_series(marts.fact_rows(batch.observations))
    return forecast.terminus_lateness_classifier(series, batch.stops)
