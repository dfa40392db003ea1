"""What each of five document filters removes, alone and in every order.

Filters that look at one text leave a short row for each document. Repeated texts are found in two
steps. A counting Bloom filter over hashes of all texts tells which are surely unique: one of their
counters is 1. Only the others are compared as whole texts. Documents that fail the same filters are
then counted together, and every order of the filters is worked out from these few counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.llm.text import blocks, words
from railpulse.session import scratch_path

MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITALS_PERCENT = 10
SYMBOLS = b"#$%&*|"
FILTERS = "ABCDE"  # few words, repeated words, capitals, symbols, repeated text
ORDERS = ["".join(order) for order in permutations(FILTERS)]

COUNTERS = 16  # of the Bloom filter for each document
BITMAP = 1 << 15  # counters whose state Spark keeps in one bitmap
MOST_BITMAPS = 1 << 15  # 128 MB; with more than 67 million documents more texts count as possibly repeated


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of set flags between each bound and the next."""
    sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return np.diff(sums[bounds])


def failed(texts: pa.Array) -> np.ndarray:
    """Which of the first four filters each text fails: (text, filter)."""
    found = words(texts)
    hashes, count = found.hashes(), np.diff(found.first)
    distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(found.first[:-1], found.first[1:])], np.int64)
    data, bounds = found.data, found.bounds
    characters = _per_text((data & 0xC0) != 0x80, bounds)
    capitals = _per_text((data >= 65) & (data <= 90), bounds)
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True
    return np.stack(
        [
            count < MIN_WORDS,
            100 * distinct < MIN_DISTINCT_PERCENT * count,
            100 * capitals > MAX_CAPITALS_PERCENT * characters,
            _per_text(symbol[data], bounds) > 0,
        ],
        axis=1,
    )


def text_flags(docs: DataFrame) -> DataFrame:
    """(doc_id, part, content, fails): a hash of each text and the letters of the filters that it fails by itself."""
    names = np.array(["".join(f for i, f in enumerate(FILTERS[:4]) if n >> i & 1) for n in range(16)], object)

    def flagged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            fails = names[failed(block.column("text")) @ (1 << np.arange(4))]
            kept = [block.column(name) for name in ("doc_id", "part", "content")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(fails, pa.string())], ["doc_id", "part", "content", "fails"])

    return docs.mapInArrow(flagged, "doc_id long, part string, content long, fails string")


def _counters() -> list[Column]:
    """Places of a text's three counters in its bitmap."""
    return [F.shiftrightunsigned("content", n).bitwiseAND(F.lit(BITMAP - 1)) for n in (19, 34, 49)]


def _bitmap(bitmaps: int) -> Column:
    return F.pmod(F.col("content"), F.lit(bitmaps)).alias("bitmap")


def crowded_counters(flags: DataFrame, bitmaps: int) -> DataFrame:
    """(bitmap, crowded): a bit for each counter of the Bloom filter that is above 1.

    Tasks count their own texts first; these partial filters are then added up.
    """
    counters = flags.select(_bitmap(bitmaps), F.explode(F.array(*_counters())).alias("counter"))
    above_one = counters.groupBy("bitmap", "counter").agg(F.count("*").alias("n")).where("n > 1")
    return above_one.groupBy("bitmap").agg(F.bitmap_construct_agg("counter").alias("crowded"))


def maybe_repeated(rows: DataFrame, crowded: DataFrame, bitmaps: int) -> DataFrame:
    """The rows (with ``content``) of which no counter is 1. The filter has at most ``MOST_BITMAPS`` rows of 4 KB."""

    def is_set(counter: Column) -> Column:
        byte = F.substring("crowded", (F.shiftright(counter, 3) + 1).cast("int"), F.lit(1))
        value = F.conv(F.hex(byte), 16, 10).cast("int")
        return F.pmod(F.floor(value / F.pow(F.lit(2), counter.bitwiseAND(F.lit(7)))), F.lit(2)) == 1

    a, b, c = map(is_set, _counters())
    return rows.withColumn("bitmap", _bitmap(bitmaps)).join(F.broadcast(crowded), "bitmap").where(a & b & c).drop("bitmap", "crowded")


def flag_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(doc_id, part, fails) of each document: the letters of all filters that it fails."""
    folder = scratch_path(spark, "filters")
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    ).withColumn("content", F.xxhash64("text"))
    text_flags(texts).write.parquet(f"{folder}/flags")
    flags = spark.read.parquet(f"{folder}/flags")
    bitmaps = min(MOST_BITMAPS, max(1, -(-COUNTERS * flags.count() // BITMAP)))
    crowded_counters(flags, bitmaps).write.parquet(f"{folder}/crowded")
    crowded = spark.read.parquet(f"{folder}/crowded")
    firsts = (
        maybe_repeated(texts.where("doc_id IS NOT NULL"), crowded, bitmaps)
        .groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id", F.xxhash64("text").alias("content"))
    )
    later = maybe_repeated(flags.where("doc_id IS NOT NULL").select("doc_id", "content"), crowded, bitmaps).distinct()
    later = later.join(firsts, ["doc_id", "content"], "left_anti").withColumn("repeats", F.lit("E"))
    return flags.join(later, ["doc_id", "content"], "left").select(
        "doc_id", "part", F.concat("fails", F.coalesce("repeats", F.lit(""))).alias("fails")
    )


def audit_orders(counts: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step from counts (part, fails, n, good, toxic).

    ``kept`` documents are left after the step and ``removed`` ones went in it. ``redundant`` ones fail its
    filter but were gone, ``unique_fails`` fail no other filter, ``good_lost`` and ``toxic_lost`` are removed
    ones with that label, and ``shapley`` is what the filter removes in all orders together.
    """
    sums = counts.groupBy("part").agg(F.collect_list(F.struct("fails", "n", "good", "toxic")).alias("groups"))
    steps = sums.withColumn("filter_order", F.explode(F.lit(ORDERS))).select(
        "part", "filter_order", "groups", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step")
    )
    own = F.substring("filter_order", F.col("step"), F.lit(1))
    before = F.left("filter_order", F.col("step") - 1)

    def total(what: str, when) -> Column:
        chosen = F.filter("groups", lambda g: when(g["fails"]))
        return F.aggregate(chosen, F.lit(0).cast("long"), lambda sum_, g: sum_ + g[what])

    def gone(fails: Column) -> Column:
        return F.call_function("translate", fails, before, F.lit("")) != fails

    def fails_own(fails: Column) -> Column:
        return F.contains(fails, own)

    # A document that fails m filters meets its own one first in one of m orders.
    share = F.aggregate(
        F.filter("groups", lambda g: fails_own(g["fails"])),
        F.lit(0).cast("long"),
        lambda sum_, g: sum_ + (g["n"] * len(ORDERS) / F.length(g["fails"])).cast("long"),
    )
    return steps.select(
        "part",
        "filter_order",
        "step",
        total("n", lambda f: ~gone(f) & ~fails_own(f)).alias("kept"),
        total("n", lambda f: ~gone(f) & fails_own(f)).alias("removed"),
        total("n", lambda f: gone(f) & fails_own(f)).alias("redundant"),
        total("n", lambda f: f == own).alias("unique_fails"),
        total("good", lambda f: ~gone(f) & fails_own(f)).alias("good_lost"),
        total("toxic", lambda f: ~gone(f) & fails_own(f)).alias("toxic_lost"),
        share.alias("shapley"),
    )


def audit_filters(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The audit of all orders for each language of ``docs`` (doc_id, text, lang), see :func:`audit_orders`.

    ``labels`` has doc_id, quality and toxic. A NULL text is empty and a NULL language the part ``''``.
    Documents without doc_id repeat no other's text and have no labels; rows that share text and doc_id do
    not repeat each other. If labels repeat a doc_id, one that says 1 is enough. No documents give no rows.
    """
    known = labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    counts = flag_documents(spark, docs).join(known, "doc_id", "left").groupBy("part", "fails").agg(
        F.count("*").alias("n"),
        F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
        F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"),
    )
    return audit_orders(counts)
