"""The warehouse refresh: landed files → staging → core → marts, one batch at a time.

A batch is the set of snapshot files waiting in the landing folder when the refresh starts;
files landing during the run wait for the next one. Each batch goes through fixed steps,
recorded durably in a progress log under the warehouse root:

1. ``started``: the batch's file list (its manifest) is written.
2. ``staged``: the six staging tables are overwritten from the batch's files only.
3. ``core``: dimensions, then facts, are merged into the core tables.
4. ``marts``: the stop delay mart, then the trip mart, are updated for the touched trips.
   Then what could not be loaded is added to the core table ``rejects``.
5. ``committed``: the batch is done; only now are its files archived (``archived``).

A refresh that finds an unfinished batch replays it from its manifest before taking new
files. Every step is idempotent (staging is overwritten, merges are keyed, mart updates
replace whole trips), so replaying is safe. Every mart window stays within one trip, so
recomputing just the touched trips from all their core rows equals a full rebuild.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from railpulse.sources.fs import filesystem, qualified
from railpulse.operators import marts
from railpulse.operators.merge import (
    above_high_water,
    high_water_mark,
    replace_trips,
    touched_trips,
    upsert,
)
from railpulse.operators.observations import record_rejects, valid_records
from railpulse.operators.star import StarBatch
from railpulse.plans.audit import store_rejects
from railpulse.schemas import MART_TABLES, MERGE_KEYS, STAR_TABLES, TRIP_KEY
from railpulse.sources.files import move_files
from railpulse.sources.lake import PROCESSED_PREFIX, WAITING_PREFIX
from railpulse.sources.snapshots import read_snapshot_files
from railpulse.sources.warehouse import Warehouse

DIMENSIONS = ["train_dim", "station_dim", "train_time_dim", "route_stop_dim"]
FACTS = ["train_position_fact", "train_time_fact"]

PROGRESS_SCHEMA = StructType(
    [StructField("batch_id", LongType()), StructField("step", StringType()),
     StructField("run_id", StringType())]
)


class StopRequested(RuntimeError):
    """Raised when a refresh is asked to stop after a given step (used to test restarts)."""


# --- building and loading one batch ---------------------------------------------------------


def build_staging(spark: SparkSession, records: DataFrame, work_dir: str) -> dict[str, DataFrame]:
    """The six staging tables of one batch.

    The batch's valid records are written once to ``work_dir``, whole, and every table is built
    from that copy. Flattened, they would take many times the space. A trip's polls follow each
    other there: they repeat most values, so the facts are much smaller when they are shuffled.
    """
    path = f"{work_dir}/records"
    ordered = valid_records(records).sortWithinPartitions(*TRIP_KEY, "collected_at_t")
    ordered.write.mode("overwrite").parquet(path)
    return dict(StarBatch(spark.read.parquet(path)).tables)


def load_staging(wh: Warehouse, records: DataFrame, work_dir: str) -> None:
    """Overwrites the six staging tables with one batch (facts date-partitioned), and the table
    ``record_rejects`` with the records and stops that the batch could not load."""
    for name, df in build_staging(wh.spark, records, work_dir).items():
        wh.write_staging(name, df)
    wh.write_staging("record_rejects", record_rejects(records))


def service_dates(df: DataFrame) -> list:
    return [r[0] for r in df.select("train_instance_date").distinct().collect()]


def merge_core(wh: Warehouse, late: str = "drop", tables: list[str] = STAR_TABLES) -> None:
    """Merges the live staging ``tables`` into the core tables: dimensions first, then facts.

    Facts are rewritten only in the service-date partitions the batch touches.
    """
    for name in [d for d in DIMENSIONS if d in tables]:
        merged = upsert(wh.read("core", name), wh.read_staging(name), MERGE_KEYS[name])
        wh.write("core", name, merged)
    for name in [f for f in FACTS if f in tables]:
        batch = wh.read_staging(name)
        core = wh.read("core", name)
        dates = service_dates(batch)
        if name == "train_time_fact" and core is not None and late == "drop":
            batch = above_high_water(batch, high_water_mark(core))
            dates = service_dates(batch)
        if not dates and core is not None:
            continue
        core_part = core.where(F.col("train_instance_date").isin(dates)) if core is not None else None
        merged = upsert(core_part, batch, MERGE_KEYS[name])
        wh.write("core", name, merged, whole=core is None, dealt=core is None)


def _trip_mart(series: DataFrame, trains: DataFrame) -> DataFrame:
    trips = marts.trip_last_stop(series, trains).select(*marts.TRIP_MART_COLUMNS, "delay_minutes")
    return marts.with_trip_key(trips)


def update_marts(wh: Warehouse, trips: DataFrame | None = None) -> None:
    """Updates the stop mart, then the trip mart, for ``trips``, or those that the live staging batch touched.

    The stop mart's rows of each touched trip are recomputed from all of that trip's core
    time-fact rows and replace the old ones. So do the trip mart's, and trips of a train with new
    endpoints get these. Both marts are rewritten only on service dates where something changes.
    """
    if trips is None:
        trips = touched_trips(wh.read_staging("train_time_fact"))
    dates = service_dates(trips)
    core_fact = wh.read("core", "train_time_fact").where(F.col("train_instance_date").isin(dates))
    fact_rows = core_fact.join(trips, TRIP_KEY, "left_semi")
    recomputed = marts.with_record_keys(marts.stop_delay_series(fact_rows))
    old_series = wh.read("marts", "time_series_train")
    old_part = (
        old_series.where(F.col("train_instance_date").isin(dates)) if old_series is not None else None
    )
    series = replace_trips(old_part, recomputed, trips)
    if dates or old_series is None:
        wh.write("marts", "time_series_train", series, whole=old_series is None)

    trains = wh.read("core", "train_dim")
    new_series = (
        wh.read("marts", "time_series_train")
        .where(F.col("train_instance_date").isin(dates))
        .join(trips, TRIP_KEY, "left_semi")
    )
    fresh = _trip_mart(new_series, trains)
    old_trips = wh.read("marts", "on_time_train_instance")
    if old_trips is None:
        wh.write("marts", "on_time_train_instance", fresh)
        return
    routed = old_trips.join(trains, "train_id", "left")
    same = F.col("departing_location").eqNullSafe(F.col("from_loc")) & F.col(
        "final_arrival_destination"
    ).eqNullSafe(F.col("to_loc"))
    changed = sorted({*dates, *service_dates(routed.where(~same))})
    if changed:
        current = routed.where(F.col("train_instance_date").isin(changed)).withColumns(
            {"departing_location": F.col("from_loc"), "final_arrival_destination": F.col("to_loc")}
        )
        merged = replace_trips(current.select(*fresh.columns), fresh, trips)
        wh.write("marts", "on_time_train_instance", merged, whole=False)


def rebuild_marts(wh: Warehouse) -> None:
    """Replaces both marts by ones made from the core tables alone, over all history.

    For use after a change to a delay rule; rebuilding again changes nothing.
    """
    series = marts.stop_delay_series(wh.read("core", "train_time_fact"))
    wh.write("marts", "time_series_train", marts.with_record_keys(series))
    trips = _trip_mart(wh.read("marts", "time_series_train"), wh.read("core", "train_dim"))
    wh.write("marts", "on_time_train_instance", trips)


# --- the refresh with its progress log --------------------------------------------------------


class Refresh:
    """Runs batches of landed files through staging, core and marts, resumably."""

    def __init__(self, spark: SparkSession, warehouse_root: str, landing_root: str, late: str = "merge"):
        self.spark = spark
        self.wh = Warehouse(spark, warehouse_root)
        self.landing = qualified(spark, landing_root).rstrip("/")
        self.late = late
        self.progress_path = f"{self.wh.root}/_progress"
        self.run_id = uuid.uuid4().hex

    # progress log

    def _log(self, batch_id: int, step: str) -> None:
        row = self.spark.createDataFrame([(batch_id, step, self.run_id)], PROGRESS_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(self.progress_path)

    def steps(self) -> dict[int, set[str]]:
        from railpulse.sources.warehouse import path_exists

        if not path_exists(self.progress_path):
            return {}
        out: dict[int, set[str]] = {}
        for r in self.spark.read.parquet(self.progress_path).collect():
            out.setdefault(r.batch_id, set()).add(r.step)
        return out

    def _manifest_path(self, batch_id: int) -> str:
        return f"{self.wh.root}/_batches/{batch_id}/manifest"

    def _work_dir(self, batch_id: int) -> str:
        return f"{self.wh.root}/_batches/{batch_id}/work-{self.run_id}"

    # landing folder

    def waiting_files(self) -> list[str]:
        """Names of the ``*.json`` and ``*.json.gz`` files now in the landing folder's waiting area."""
        from pyarrow import fs as pafs

        fsys, base = filesystem(f"{self.landing}/{WAITING_PREFIX}")
        info = fsys.get_file_info(base)
        if info.type == pafs.FileType.NotFound:
            return []
        listing = fsys.get_file_info(pafs.FileSelector(base, recursive=False))
        names = [i.base_name for i in listing if i.type == pafs.FileType.File]
        return sorted(n for n in names if n.endswith((".json", ".json.gz")))

    def _consumed(self, steps: dict[int, set[str]]) -> set[str]:
        """Files of committed batches that are not archived yet (so still waiting on disk).

        Archived files have left the landing folder, so the set stays small however long the
        history; a file delivered again after archiving is simply loaded again, which the
        keyed merges make harmless.
        """
        done = [b for b, s in steps.items() if "committed" in s and "archived" not in s]
        if not done:
            return set()
        paths = [self._manifest_path(b) for b in done]
        return {r.file_name for r in self.spark.read.parquet(*paths).collect()}

    # one run

    def run_once(self, stop_after: str | None = None) -> int | None:
        """Processes the unfinished batch, else the waiting files; returns the batch id or None."""
        steps = self.steps()
        unfinished = [b for b, s in steps.items() if "committed" not in s]
        if unfinished:
            batch_id = max(unfinished)
            files = [r.file_name for r in self.spark.read.parquet(self._manifest_path(batch_id)).collect()]
        else:
            self._archive_committed(steps)
            steps = self.steps()
            consumed = self._consumed(steps)
            files = [f for f in self.waiting_files() if f not in consumed]
            if not files:
                return None
            batch_id = max(steps, default=0) + 1
            manifest = self.spark.createDataFrame([(f,) for f in files], "file_name string")
            manifest.coalesce(1).write.mode("overwrite").parquet(self._manifest_path(batch_id))
            self._log(batch_id, "started")
        self._process(batch_id, files, stop_after)
        self._archive_committed(self.steps())
        return batch_id

    def _process(self, batch_id: int, files: list[str], stop_after: str | None) -> None:
        work = self._work_dir(batch_id)
        paths = [f"{self.landing}/{WAITING_PREFIX}{f}" for f in files]
        records = read_snapshot_files(self.spark, paths)
        load_staging(self.wh, records, work)
        self._log(batch_id, "staged")
        if stop_after == "staged":
            raise StopRequested(f"stopped after staging batch {batch_id}")
        merge_core(self.wh, late=self.late)
        self._log(batch_id, "core")
        update_marts(self.wh)
        self._log(batch_id, "marts")
        self._keep_rejects(batch_id, records)
        self._log(batch_id, "committed")

    def _keep_rejects(self, batch_id: int, records: DataFrame) -> None:
        """Adds what the batch could not load to the rejects of all batches, once per batch.

        A file from which no record could be read is listed with the reason ``no_records``.
        """
        manifest = self.spark.read.parquet(self._manifest_path(batch_id))
        readable = records.where("train_id IS NOT NULL").select("file_name").distinct()
        unread = manifest.join(readable, "file_name", "left_anti").select("file_name", F.lit("no_records").alias("reason"))
        rejects = self.wh.read_staging("record_rejects").where("train_id IS NOT NULL")
        rows = rejects.unionByName(unread, allowMissingColumns=True)
        store_rejects(self.wh, rows, batch_id)

    def _archive_committed(self, steps: dict[int, set[str]]) -> None:
        """Moves files of committed batches to the processed folder, if not done yet."""
        for batch_id, s in sorted(steps.items()):
            if "committed" in s and "archived" not in s:
                manifest = self.spark.read.parquet(self._manifest_path(batch_id))
                plan = manifest.select(
                    F.concat(F.lit(WAITING_PREFIX), "file_name").alias("from_path"),
                    F.concat(F.lit(PROCESSED_PREFIX), "file_name").alias("to_path"),
                    F.lit(True).alias("keep"),
                )
                move_files(plan, self.landing).write.format("noop").mode("overwrite").save()
                self._log(batch_id, "archived")

    def run(self) -> list[int]:
        """Runs batches until no file is waiting."""
        done = []
        while True:
            b = self.run_once()
            if b is None:
                return done
            done.append(b)

    def table_counts(self) -> DataFrame:
        """Final row counts of the six core tables and the two marts."""
        return self.wh.count_rows("core", STAR_TABLES).unionByName(
            self.wh.count_rows("marts", MART_TABLES)
        )
