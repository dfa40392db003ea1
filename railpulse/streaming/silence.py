"""Warns once when a running train goes missing from the feed.

Spark's state store keeps one poll time for each trip that was running when last seen. A timer on
the feed's own clock (the poll times, not the wall clock) ends the wait, so an outage of the whole
feed warns of nothing that is back in the next poll. The state goes when the trip stops running or
has been warned about.

Polls must arrive in order, each in one micro-batch; older ones are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from railpulse.schemas import TRIP_KEY
from railpulse.streaming.jobs import KeyedSink, start_query, valid_stream

SILENT_SECONDS = 30 * 60

# ``poll`` for a poll that has the trip; ``since`` and ``back`` for a time without it.
WATCHED = "train_id string, train_instance_date date, poll long, since long, back long"


def watch_trip(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Lists a trip's polls and the long gaps after polls at which it was running."""
    polls, gaps = [], []
    if state.hasTimedOut:
        gaps.append((state.get[0], None))
        state.remove()
    else:
        last = state.get[0] if state.exists else None
        seen = pd.concat(batches).groupby("poll")["running"].max()
        polls = [int(p) for p in seen.index]
        for poll, running in zip(polls, seen):
            if last is not None and poll - last > SILENT_SECONDS:
                gaps.append((last, poll))
            last = poll if running else None
        if last is not None:
            state.update((last,))
            # The watermark stays one millisecond behind the latest poll and must pass the timer.
            state.setTimeoutTimestamp((last + SILENT_SECONDS) * 1000 - 2)
        elif state.exists:
            state.remove()
    rows = [(*key, p, None, None) for p in polls] + [(*key, None, *g) for g in gaps]
    columns = ["train_id", "train_instance_date", "poll", "since", "back"]
    yield pd.DataFrame(rows, columns=columns).astype({c: "Int64" for c in columns[2:]})


def watched_trips(records: DataFrame) -> DataFrame:
    """The stream of every trip's polls and gaps."""
    running = F.coalesce("departed", F.lit(False)) & ~F.coalesce("arrived", F.lit(False))
    rows = valid_stream(records).select(
        *TRIP_KEY, "collected_at_t", F.unix_seconds("collected_at_t").alias("poll"), running.alias("running")
    )
    return rows.withWatermark("collected_at_t", "1 millisecond").groupBy(*TRIP_KEY).applyInPandasWithState(
        watch_trip, WATCHED, "since long", "append", GroupStateTimeout.EventTimeTimeout
    )


def silences(gaps: DataFrame, polls: DataFrame) -> DataFrame:
    """The gaps in which the feed had a poll late enough to warn, with the earliest such poll.

    Polls and gaps meet in one sorted sequence. It has one row a minute at most, from the first gap on.
    """
    due = F.col("since") + SILENT_SECONDS
    first_due = gaps.agg(F.min(due).alias("first_due"))
    recent = polls.join(F.broadcast(first_due), F.col("poll") >= F.col("first_due")).select("poll")
    times = recent.select(F.col("poll").alias("at"), "poll", F.lit(None).cast("long").alias("since")).unionByName(
        gaps.select(due.alias("at"), F.lit(None).cast("long").alias("poll"), "since").distinct()
    )
    # Later polls first; at the same time the poll comes before the gap that is due.
    onwards = Window.orderBy(F.desc("at"), F.desc_nulls_last("poll"))
    warned = times.withColumn("warned", F.last("poll", ignorenulls=True).over(onwards)).where("since IS NOT NULL")
    return gaps.join(warned.select("since", "warned"), "since").where("warned < back OR back IS NULL").select(
        *TRIP_KEY, F.timestamp_seconds("since").alias("silent_since"), F.timestamp_seconds("warned").alias("warned_at")
    )


def start_silent_trains(records: DataFrame, sink_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Adds each silence once to ``silent_trains`` under ``sink_root``, also after a restart."""
    spark = records.sparkSession
    warnings = KeyedSink(spark, sink_root, "silent_trains", [*TRIP_KEY, "silent_since"])
    polls = KeyedSink(spark, sink_root, "feed_polls", ["poll"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Written first, so that each trip's state is worked out once.
        warnings.wh.write("stream", "watched_trips", batch)
        watched = warnings.wh.read("stream", "watched_trips")
        seen = watched.where("poll IS NOT NULL").select("poll").distinct()
        polls.merge(seen.withColumn("poll_date", F.to_date(F.timestamp_seconds("poll"))), batch_id)
        gaps = watched.where("since IS NOT NULL").select(*TRIP_KEY, "since", "back")
        warnings.merge(silences(gaps, polls.read()), batch_id)

    return start_query(watched_trips(records), checkpoint, handle, available_now, mode="append")
