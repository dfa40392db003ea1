"""Removing passages that occur more than once, by seed and extend.

Every window of 35 words has an anchor, the smallest hash of its eight-word runs. Equal windows
have equal anchors, so passages are only compared where an anchor occurs more than once.
Neighbouring windows with the same anchor form a seed, and the seed's stretch is all the words
that they cover to both sides of the anchor. Seeds of one anchor with equal stretches repeat as
a whole; the others are compared window by window, which finds how far each match extends. The
windows found make up the maximal repeats, whose words are removed.

Copies are counted, never paired: a passage with a million copies costs as much as a million
passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.llm.text import Words, blocks, run_hashes, words
from railpulse.session import scratch_path

WINDOW = 35
ANCHOR = 8
RUNS = WINDOW - ANCHOR + 1  # eight-word runs in a window


def _anchors(runs: np.ndarray) -> np.ndarray:
    """The smallest of the run hashes in the window that starts at each word."""
    least, width = runs, 1
    while width < RUNS:
        step = min(width, RUNS - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return least


def _windows(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word and document of every window that lies in one document."""
    count = np.diff(found.first)
    doc = np.repeat(np.arange(len(count)), count)
    starts = np.arange(len(doc))
    inside = starts + WINDOW <= found.first[1:][doc]
    return starts[inside], doc[inside]


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        found = words(block.column("text"))
        starts, doc = _windows(found)
        if not len(starts):
            continue
        hashes = found.hashes()
        all_starts = np.arange(len(hashes) - ANCHOR + 1)
        runs = run_hashes(hashes, all_starts, all_starts + ANCHOR)
        anchors = _anchors(runs)[starts]
        new = np.flatnonzero(np.concatenate(([True], (anchors[1:] != anchors[:-1]) | (doc[1:] != doc[:-1]))))
        last = np.concatenate((new[1:], [len(starts)])) - 1
        stretches = run_hashes(hashes, starts[new], starts[last] + WINDOW)
        # Only a seed that holds its anchor more than once can repeat a window by itself.
        width = last - new + RUNS
        offsets = np.cumsum(width) - width
        covered = np.arange(width.sum()) + np.repeat(starts[new] - offsets, width)
        held = np.add.reduceat((runs[covered] == np.repeat(anchors[new], width)).astype(np.int32), offsets)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(anchors[new].view(np.int64)),
                pa.array(stretches.view(np.int64)),
                block.column("doc_id").take(pa.array(doc[new])),
                pa.array((starts[new] - found.first[doc[new]]).astype(np.int32)),
                pa.array((last - new + 1).astype(np.int32)),
                pa.array(held > 1),
            ],
            ["anchor", "stretch", "doc_id", "first", "n", "periodic"],
        )


def _single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of each document's listed seeds, with their hashes."""
    for block in blocks(batches):
        found = words(block.column("text"))
        seeds = block.column("seeds")
        flat = seeds.flatten()
        anchor, first, n, alone = (flat.field(name).to_numpy(zero_copy_only=False) for name in ("anchor", "first", "n", "alone"))
        doc = np.repeat(np.arange(len(seeds)), seeds.value_lengths().to_numpy(zero_copy_only=False))
        each = np.repeat(np.arange(len(n)), n)
        at = np.arange(len(each)) - np.repeat(np.cumsum(n) - n, n) + first[each]
        starts = found.first[doc[each]] + at
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(anchor[each]),
                pa.array(run_hashes(found.hashes(), starts, starts + WINDOW).view(np.int64)),
                block.column("doc_id").take(pa.array(doc[each])),
                pa.array(at.astype(np.int32)),
                pa.array(alone[each]),
            ],
            ["anchor", "window", "doc_id", "first", "alone"],
        )


def _cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        found = words(block.column("text"))
        spans = block.column("spans")
        doc = np.repeat(np.arange(len(spans)), pc.fill_null(spans.value_lengths(), 0).to_numpy(zero_copy_only=False))
        flat = spans.flatten()
        starts = found.first[doc] + flat.field("first").to_numpy(zero_copy_only=False)
        change = np.zeros(len(found.starts) + 1, np.int64)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + flat.field("n").to_numpy(zero_copy_only=False) + WINDOW - 1, -1)
        kept = np.cumsum(change[:-1]) == 0
        # Kept bytes: those of kept words, and one space after each but the last of a text.
        inside = np.zeros(len(found.data) + 1, np.int8)
        inside[found.starts[kept]] += 1
        inside[found.ends[kept]] -= 1
        mask = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
        index = np.flatnonzero(kept)
        owner = np.searchsorted(found.first, index, "right") - 1
        spaces = found.ends[index[:-1][owner[1:] == owner[:-1]]]
        data = found.data.copy()
        data[spaces] = 32
        mask[spaces] = True
        sums = np.concatenate(([0], np.cumsum(mask)))
        text = data[mask].tobytes()
        bounds = sums[found.bounds]
        removed = np.concatenate(([0], np.cumsum(~kept)))[found.first]
        texts = [text[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays(
            [
                block.column("doc_id"),
                pa.array(np.diff(found.first).astype(np.int64)),
                pa.array(np.diff(removed).astype(np.int64)),
                pa.array(texts, pa.binary()).cast(pa.string()),
            ],
            ["doc_id", "n_words", "n_removed", "kept"],
        )


def remove_repeats(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) for each row of ``docs`` (doc_id, text).

    ``kept`` is the text without the words of any 35-word passage that also starts anywhere
    else, in the same document or another, joined by single spaces. A text that is NULL, empty or
    shorter than a passage keeps all its words. A repeated row repeats every passage of the
    first. Other columns of ``docs`` are ignored; rows need a distinct doc_id.
    """
    folder = scratch_path(spark, "repeats")

    def saved(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    seeds = saved(texts.mapInArrow(_seeds, "anchor long, stretch long, doc_id long, first int, n int, periodic boolean"), "seeds")
    anchors = (
        seeds.groupBy("anchor")
        .agg(
            F.count("*").alias("seeds"),
            F.min("stretch").alias("low"),
            F.max("stretch").alias("high"),
            F.max("periodic").alias("periodic"),
        )
        .where("seeds > 1 OR periodic")
        .select("anchor", (F.col("low") < F.col("high")).alias("several"), (F.col("seeds") == 1).alias("single"))
        .select("anchor", F.expr("several OR single").alias("mixed"))
    )
    found = saved(seeds.drop("periodic").join(anchors, "anchor"), "found")

    # One seed of each stretch stands for all that are equal to it.
    stretches = (
        found.where("mixed")
        .groupBy("anchor", "stretch")
        .agg(F.count("*").alias("seeds"), F.min(F.struct("doc_id", "first", "n")).alias("seed"))
    )
    listed = stretches.groupBy(F.col("seed.doc_id").alias("doc_id")).agg(
        F.collect_list(
            F.struct("anchor", "seed.first", "seed.n", (F.col("seeds") == 1).alias("alone"))
        ).alias("seeds")
    )
    windows = saved(
        texts.join(listed, "doc_id").mapInArrow(
            _single_windows, "anchor long, window long, doc_id long, first int, alone boolean"
        ),
        "windows",
    )
    repeated = windows.groupBy("anchor", "window").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    partial = windows.where("alone").join(repeated, ["anchor", "window"], "left_semi")

    copied = stretches.where("seeds > 1").select("anchor", "stretch")
    whole = found.where("NOT mixed").unionByName(found.where("mixed").join(copied, ["anchor", "stretch"], "left_semi"))
    spans = (
        whole.select("doc_id", "first", "n")
        .unionByName(partial.select("doc_id", "first", F.lit(1).alias("n")))
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("first", "n")).alias("spans"))
    )
    return texts.join(spans, "doc_id", "left").mapInArrow(
        _cleaned, "doc_id long, n_words long, n_removed long, kept string"
    )
