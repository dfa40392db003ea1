"""Packing documents into token sequences of a fixed capacity by bulk-synchronous best fit.

Pieces longer than half a sequence open one each. The others follow in bands of similar length,
the longest first. In each round the band's pieces and the gaps that can hold them are sorted by
size over the whole cluster, and one sweep gives every gap the longest piece below it that no
smaller gap has taken. Then the gaps shrink and the next band follows. How many gaps a band needs is
known beforehand from the numbers of each size: no more are opened, and what is lacking is made up by
new sequences in the same round, so every piece of the band finds its place.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railpulse.llm.text import blocks
from railpulse.llm.tokens import encoder, vocabulary_path
from railpulse.session import scratch_path

CAPACITY = 1024
END_OF_TEXT = 2
NARROW_BANDS = 8  # pieces a sequence holds up to which each number of them is a band of its own


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = END_OF_TEXT) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) of every document's ids, ``end_id`` last.

    A document longer than ``capacity`` is cut into full pieces after a first one that may be
    shorter. A NULL text counts as empty and still gives one piece with the end id.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], "<u4").tobytes()
        encode = encoder(vocabulary).ids
        for block in blocks(batches):
            rows = []
            for doc_id, text in zip(block.column("doc_id").to_pylist(), block.column("text").to_pylist()):
                ids = encode(text or "") + end
                n = len(ids) // 4
                starts = [0, *range(n % capacity or capacity, n, capacity)]
                for piece, (start, stop) in enumerate(zip(starts, [*starts[1:], n])):
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def bands(lengths: list[int], capacity: int) -> Iterator[tuple[int, int]]:
    """(above, longest) of each band of ``lengths``, so that equally many of its pieces fill a sequence.

    Where a sequence holds many pieces, a band spans twice as many.
    """
    while lengths:
        longest = max(lengths)
        fit = capacity // longest
        above = capacity // (fit + 1 if fit < NARROW_BANDS else 2 * fit)
        yield above, longest
        lengths = [n for n in lengths if n <= above]


def missing_slots(pieces: dict[int, int], slots: dict[int, int]) -> int:
    """How many pieces find no slot of their size or more, given the number of each size."""
    balance = missing = 0
    for size in sorted({*pieces, *slots}, reverse=True):
        balance += pieces.get(size, 0) - slots.get(size, 0)
        missing = max(missing, balance)
    return missing


def slots_to_open(pieces: dict[int, int], gaps: dict[int, int], longest: int, capacity: int) -> tuple[int, int, int]:
    """Which gaps take a band's pieces: (widest, slots, sequences), given the number of each size.

    Gaps narrower than the longest piece take one piece each. For the pieces that these cannot hold, wider
    gaps open, the narrowest first, with a slot for each longest piece that fits; those of the widest size
    open only ``slots`` each. If that is not enough, so many new sequences are needed.
    """
    needed = missing_slots(pieces, {gap: n for gap, n in gaps.items() if gap < longest})
    for gap in sorted(gap for gap in gaps if gap >= longest):
        if gaps[gap] * (gap // longest) >= needed:
            return gap, -(-needed // gaps[gap]), 0
        needed -= gaps[gap] * (gap // longest)
    return capacity, capacity // longest, -(-needed // (capacity // longest))


def sweep(spark: SparkSession, pieces: DataFrame, slots: DataFrame) -> DataFrame:
    """(row, sequence_id, length): each slot with the longest piece that fits and no smaller slot took.

    In ascending order a piece counts one up and a slot one down. A slot then takes the piece that
    last led up to the level from which it leads down. Pieces and slots alternate on each level,
    and at most two of them have the same size, so no level is large, however common a length.
    """
    path = scratch_path(spark, "sweep")
    pieces.select(F.col("length").alias("size"), F.lit(False).alias("slot"), F.col("row").alias("key")).unionByName(
        slots.select("size", F.lit(True).alias("slot"), F.col("sequence_id").alias("key"))
    ).repartitionByRange("size", "slot", "key").sortWithinPartitions("size", "slot", "key").withColumn(
        "at", F.monotonically_increasing_id()
    ).write.parquet(path)
    ordered = spark.read.parquet(path).withColumn("part", F.shiftright("at", 33))
    step = F.when(F.col("slot"), -1).otherwise(1)
    # One row for each size in each part of the sorted rows: bounded by capacity and parts.
    runs = ordered.groupBy("part", "size", "slot").agg(F.min("at").alias("first"), F.sum(step).alias("steps"))
    earlier = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    levels = runs.withColumn("level", F.coalesce(F.sum("steps").over(earlier), F.lit(0))).drop("steps")
    since = F.col("at") - F.col("first")
    on_level = Window.partitionBy("level").orderBy("at")
    return (
        ordered.join(F.broadcast(levels), ["part", "size", "slot"])
        .withColumn("level", F.when(F.col("slot"), F.col("level") - since).otherwise(F.col("level") + since + 1))
        .withColumn("piece", F.lag(F.struct("key", "size")).over(on_level))
        .where("slot AND piece IS NOT NULL")
        .select(F.col("piece.key").alias("row"), F.col("key").alias("sequence_id"), F.col("piece.size").alias("length"))
    )


def place(spark: SparkSession, pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """(row, sequence_id) of ``pieces`` (row, length), where row is unique and not negative.

    No length may be above ``capacity``. The driver only sees how many there are of each length.
    """
    folder = scratch_path(spark, "places")

    def kept(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def sizes(frame: DataFrame, column: str) -> dict[int, int]:
        return {r[0]: r[1] for r in frame.groupBy(column).count().collect()}

    counts = sizes(pieces, "length")
    alone = pieces.where(F.col("length") > capacity // 2)
    placed = alone.select("row", F.col("row").alias("sequence_id"))
    gaps = alone.select(F.col("row").alias("sequence_id"), (capacity - F.col("length")).alias("gap"))
    opened = 0
    for above, longest in bands([n for n in counts if n <= capacity // 2], capacity):
        band_counts = {n: counts[n] for n in counts if above < n <= longest}
        widest, slots, new = slots_to_open(band_counts, sizes(gaps.where(F.col("gap") > above), "gap"), longest, capacity)
        # New sequences have negative numbers, as those opened by one piece have that piece's.
        fresh = spark.range(-opened - new, -opened).select(F.col("id").alias("sequence_id"), F.lit(capacity).cast("long").alias("gap"))
        opened += new
        gaps = gaps.unionByName(fresh)
        number = (
            F.when(F.col("gap") < longest, 1)
            .when(F.col("gap") < widest, F.floor(F.col("gap") / longest))
            .when(F.col("gap") == widest, slots)
            .otherwise(0)
        )
        open_slots = gaps.where(F.col("gap") > above).select(
            "sequence_id", F.explode(F.array_repeat(F.least("gap", F.lit(longest)), number.cast("int"))).alias("size")
        )
        band = pieces.where((F.col("length") > above) & (F.col("length") <= longest))
        taken = kept(sweep(spark, band, open_slots), f"band-{longest}")
        placed = placed.unionByName(taken.select("row", "sequence_id"))
        changes = taken.select("sequence_id", (-F.col("length")).alias("gap"))
        gaps = kept(
            gaps.unionByName(changes).groupBy("sequence_id").agg(F.sum("gap").alias("gap")).where("gap > 0"), f"gaps-{longest}"
        )
    return placed


def pack(spark: SparkSession, docs: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of ``docs`` (doc_id, text) with its place in a sequence.

    Columns: doc_id, piece, start, length, ids_crc32, sequence_id, offset. Sequences are filled
    from offset 0 without gaps and hold ``capacity`` tokens at most. Repeated rows are packed as
    often as they occur; other columns are ignored; no rows give no sequences.
    """
    path = scratch_path(spark, "pieces")
    token_pieces(docs, vocabulary or vocabulary_path(), capacity).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    pieces = spark.read.parquet(path)
    # A sequence holds ``capacity`` pieces at most.
    before = Window.partitionBy("sequence_id").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    return (
        pieces.join(place(spark, pieces.select("row", "length"), capacity), "row")
        .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
        .select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
    )
