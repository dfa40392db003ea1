"""Near-duplicate documents by b-bit MinHash, confirmed on whole shingle sets.

Every document's five-word shingles give 96 minima. Three minima form a band; documents that
share a band are candidates. Candidates get a signature of 512 minima of which only the two
lowest bits are kept, and the share of equal bit pairs, corrected for chance agreement,
estimates the similarity of a pair before its full sets are compared.

Groups of copies never turn into all their pairs. Documents with the same set are one node.
Each node is first compared with the likeliest of its bands' leaders; then only nodes that
share a band and are still in different components are compared, which finds every link that
could join two components. In a large band they are compared in blocks within tasks, which keep
only the links that join two components, so the rows that leave a band stay in proportion to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railpulse.llm.components import connected_components
from railpulse.llm.text import U64, blocks, mix, run_hashes, words
from railpulse.session import scratch_path

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 32, 3  # a pair at 0.75 shares no band in 1 of 40 million cases
MIN_PERCENT = 75
LEADERS = 3  # of its bands that a node is compared with first
LEAST_ESTIMATE = 0.65  # over four standard deviations below 0.75
PAIRED = 64  # members of a band up to which its pairs become rows
BLOCK = 1024  # members of a larger band that a task compares with as many others
PACKED = 16  # signature words, each of 32 bit pairs
_SEEDS = mix(np.arange(1, 64 * PACKED + 1, dtype=U64)).astype(np.uint32).reshape(-1, 2)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes, sorted, in a row, and where each text's begin."""
    found = words(texts, lower=True)
    first, count = found.first[:-1], np.diff(found.first)
    n = np.where(count >= SHINGLE_WORDS, count - SHINGLE_WORDS + 1, np.minimum(count, 1))
    bounds = np.concatenate(([0], np.cumsum(n)))
    starts = np.arange(bounds[-1]) + np.repeat(first - bounds[:-1], n)
    hashes = run_hashes(found.hashes(), starts, starts + np.repeat(np.minimum(count, SHINGLE_WORDS), n))
    sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    return np.concatenate([*sets, np.empty(0, U64)]), np.cumsum([0, *map(len, sets)])


def _minima(hashes: np.ndarray, starts: np.ndarray, count: int) -> np.ndarray:
    """One row of ``count`` minima for each non-empty set."""
    short = (hashes >> U64(32)).astype(np.uint32)
    return np.stack(
        [np.minimum.reduceat((short ^ flip) * (factor | np.uint32(1)), starts) for flip, factor in _SEEDS[:count]],
        axis=1,
    ).astype(U64)


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, a hash of the whole set and the band keys of each document."""
    for block in blocks(batches):
        hashes, bounds = shingle_sets(block.column("text"))
        sizes = np.diff(bounds)
        full = np.flatnonzero(sizes)
        content = np.zeros(len(sizes), U64)
        keys = np.zeros((0, BANDS), U64)
        if len(full):
            content[full] = np.add.reduceat(mix(hashes), bounds[full])
            rows = _minima(hashes, bounds[full], BANDS * BAND_ROWS).reshape(len(full), BANDS, BAND_ROWS)
            keys = np.broadcast_to(np.arange(BANDS, dtype=U64), (len(full), BANDS))
            for i in range(BAND_ROWS):
                keys = mix(keys * U64(0x9E3779B97F4A7C15) + rows[:, :, i])
        ends = np.cumsum(np.where(sizes > 0, BANDS, 0))
        lists = pa.ListArray.from_arrays(
            pa.array(np.concatenate(([0], ends)), pa.int32()), pa.array(keys.ravel().view(np.int64))
        )
        yield pa.RecordBatch.from_arrays(
            [block.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(content.view(np.int64)), lists],
            ["doc_id", "n_shingles", "content", "bands"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The whole set and the packed signature of each document; none of them is empty."""
    for block in blocks(batches):
        hashes, bounds = shingle_sets(block.column("text"))
        pairs = (_minima(hashes, bounds[:-1], 32 * PACKED) & U64(3)).reshape(-1, PACKED, 32)
        packed = (pairs << np.arange(0, 64, 2, dtype=U64)).sum(2, dtype=U64).view(np.int64)
        sets = [hashes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
        columns = [pa.array(np.ascontiguousarray(packed[:, i])) for i in range(PACKED)]
        yield pa.RecordBatch.from_arrays(
            [block.column("doc_id"), pa.array(sets, pa.binary()), *columns],
            ["id", "items", *(f"s{i}" for i in range(PACKED))],
        )


def _similar(x: np.ndarray, y: np.ndarray) -> bool:
    """Whether two sorted sets share ``MIN_PERCENT`` of their union or more."""
    at = np.minimum(np.searchsorted(x, y), len(x) - 1)
    common = int((x[at] == y).sum())
    return 100 * common >= MIN_PERCENT * (len(x) + len(y) - common)


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose sets share ``MIN_PERCENT`` of their union or more."""
    for batch in batches:
        keep = []
        for a, b in zip(batch.column("left_items"), batch.column("right_items")):
            keep.append(_similar(np.frombuffer(a.as_buffer(), U64), np.frombuffer(b.as_buffer(), U64)))
        yield batch.select(["left", "right"]).filter(pa.array(keep, pa.bool_()))


def _joining_links(table: pa.Table) -> pa.Table:
    """Links between the two blocks of a band's members in ``table``, each joining two components.

    Pairs are tried by the same rules as in the join of small bands, the likeliest first. Those whose
    components a link has already joined are left out.
    """
    table = table.combine_chunks()
    ids, sizes, components, block = (table.column(c).to_numpy() for c in ("id", "size", "component", "block"))
    signatures = np.stack([table.column(f"s{i}").to_numpy() for i in range(PACKED)], axis=1).view(U64)
    bands = table.column("bands").combine_chunks().flatten().to_numpy().reshape(len(ids), BANDS)
    items = [np.frombuffer(x.as_buffer(), U64) for x in table.column("items")]
    band, low, high = (table.column(c)[0].as_py() for c in ("band", "low", "high"))
    joined: dict[int, int] = {}

    def root(component: int) -> int:
        while component in joined:
            component = joined[component]
        return component

    links = []
    others = np.flatnonzero(block == high)
    for a in np.flatnonzero(block == low):
        b = others[others > a] if low == high else others
        b = b[(components[b] != components[a]) & (100 * np.minimum(sizes[b], sizes[a]) >= MIN_PERCENT * np.maximum(sizes[b], sizes[a]))]
        bits = signatures[b] ^ signatures[a]
        unequal = np.bitwise_count((bits | bits >> U64(1)) & U64(0x5555555555555555)).sum(1, dtype=np.int64)
        likely = 1 - unequal / (32 * PACKED * 0.75)
        shared = bands[b] == bands[a]
        first = bands[a][shared.argmax(1)] == band
        for i in np.argsort(-likely, kind="stable"):
            if likely[i] < LEAST_ESTIMATE:
                break
            x, y = root(components[a]), root(components[b[i]])
            if first[i] and x != y and _similar(items[a], items[b[i]]):
                joined[x] = y
                links.append((ids[a], ids[b[i]]))
    left, right = zip(*links) if links else ([], [])
    return pa.table({"left": pa.array(left, pa.int64()), "right": pa.array(right, pa.int64())})


def _links_in_blocks(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (left, right) that join components within large bands; every two blocks of a band meet once."""
    blocks_ = F.ceil(F.col("members") / BLOCK).cast("int")
    placed = members.withColumn("block", F.pmod(F.xxhash64("id"), blocks_).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), blocks_ - 1))
    )
    return (
        placed.withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .join(sets, "id")
        .select("band", "low", "high", "block", "id", "size", "component", "bands", "items", *(f"s{i}" for i in range(PACKED)))
        .groupBy("band", "low", "high")
        .applyInArrow(_joining_links, "left long, right long")
    )


def estimate(a: str, b: str) -> Column:
    """Similarity of two packed signatures (struct columns), corrected for chance agreement."""
    low_bits = F.lit(0x5555555555555555)

    def unequal(i: int) -> Column:
        bits = F.col(f"{a}.s{i}").bitwiseXOR(F.col(f"{b}.s{i}"))
        return F.bit_count(bits.bitwiseOR(F.shiftrightunsigned(bits, 1)).bitwiseAND(low_bits))

    return 1 - reduce(Column.__add__, map(unequal, range(PACKED))) / (32 * PACKED * 0.75)


def _confirm(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (left, right) that hold on the full sets."""
    left = sets.select(F.col("id").alias("left"), F.col("items").alias("left_items"))
    right = sets.select(F.col("id").alias("right"), F.col("items").alias("right_items"))
    return pairs.join(left, "left").join(right, "right").select(
        "left", "right", "left_items", "right_items"
    ).mapInArrow(_linked, "left long, right long")


def near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id reachable over links of similarity 0.75 or more;
    ``kept`` marks that document. A text that is NULL or has no words has no shingles and no
    links. Texts of one to four words count as one shingle. Repeated rows repeat in the
    result; a row without doc_id forms its own component with NULL for an id and is kept.
    Other columns of ``docs`` are ignored.
    """
    folder = scratch_path(spark, "near-duplicates")

    def saved(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = saved(
        texts.mapInArrow(_bands, "doc_id long, n_shingles long, content long, bands array<long>"), "bands"
    )
    usable = signed.where("doc_id IS NOT NULL AND n_shingles > 0")
    same = usable.groupBy("content", "n_shingles").agg(F.min("doc_id").alias("node"))
    nodes = (
        usable.join(same.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
        .dropDuplicates(["doc_id"])
        .select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("size"), "bands")
    )
    members = nodes.select("id", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    crowded = saved(members.join(shared, "band"), "crowded")
    columns = [f"s{i}" for i in range(PACKED)]
    sets = saved(
        texts.join(crowded.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi")
        .dropDuplicates(["doc_id"])
        .mapInArrow(_sets, f"id long, items binary, {', '.join(f'{c} long' for c in columns)}"),
        "sets",
    )
    signatures = sets.select("id", F.struct(*columns).alias("sig"))

    # First the likeliest leaders of each node. A band is led by the member whose bands are the
    # fullest, as that is the text most like all others of its group.
    standing = crowded.groupBy("id").agg(F.sum("n").alias("standing"))
    led = (
        crowded.join(standing, "id")
        .join(signatures, "id")
        .groupBy("band")
        .agg(F.max_by(F.struct("id", "sig"), F.struct("standing", "id")).alias("leader"))
    )
    likely = (
        crowded.join(led, "band")
        .where("id <> leader.id")
        .join(signatures, "id")
        .select("id", F.col("leader.id").alias("other"), estimate("sig", "leader.sig").alias("estimate"))
        .where(F.col("estimate") >= LEAST_ESTIMATE)
        .groupBy("id")
        .agg(F.slice(F.sort_array(F.collect_set(F.struct(-F.col("estimate"), "other"))), 1, LEADERS).alias("best"))
        .select("id", F.explode("best.other").alias("other"))
    )
    tried = saved(
        likely.select(F.least("id", "other").alias("left"), F.greatest("id", "other").alias("right")).distinct(),
        "tried",
    )
    links = saved(_confirm(tried, sets), "links")

    # Then every pair that shares a band across components.
    labels = connected_components(spark, links)
    placed = crowded.join(labels.withColumnRenamed("node", "id"), "id", "left").select(
        "band", "id", F.coalesce("component", "id").alias("component")
    )
    parts = placed.groupBy("band", "component").agg(F.count("*").alias("n"))
    split = parts.groupBy("band").agg(
        F.count("*").alias("parts"), F.sum("n").alias("members"), F.max_by("component", F.struct("n", "component")).alias("largest")
    )
    open_bands = saved(placed.join(split.where("parts > 1"), "band").join(nodes, "id"), "open")
    # One side of a pair is always outside the band's largest component, and a pair counts only
    # in the first band that it shares.
    paired = open_bands.where(F.col("members") <= PAIRED).join(signatures, "id")
    a, b = paired.where("component <> largest").alias("a"), paired.alias("b")
    across = (
        a.join(
            b,
            (F.col("a.band") == F.col("b.band"))
            & (F.col("a.component") != F.col("b.component"))
            & (100 * F.least("a.size", "b.size") >= MIN_PERCENT * F.greatest("a.size", "b.size"))
            & (estimate("a.sig", "b.sig") >= LEAST_ESTIMATE)
            & (F.get(F.array_intersect("a.bands", "b.bands"), F.lit(0)) == F.col("a.band")),
        )
        .select(F.least("a.id", "b.id").alias("left"), F.greatest("a.id", "b.id").alias("right"))
        .distinct()
        .join(tried, ["left", "right"], "left_anti")
    )
    in_blocks = _links_in_blocks(open_bands.where(F.col("members") > PAIRED), sets)
    more = saved(_confirm(across, sets).unionByName(in_blocks), "more-links")
    if not more.isEmpty():
        labels = connected_components(spark, links.unionByName(more))

    groups = same.join(labels, "node", "left").select(
        "content", "n_shingles", F.coalesce("component", "node").alias("component")
    )
    return signed.join(groups, ["content", "n_shingles"], "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, all columns unchanged.

    The one with the smallest doc_id stays. Every row is a document of its own, also if it repeats
    another's doc_id or has none.
    """
    folder = scratch_path(spark, "numbered")
    # Stored, so that a row keeps its number however often it is read.
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")).write.parquet(folder)
    numbered = spark.read.parquet(folder)
    groups = near_duplicates(spark, numbered.select(F.col("row").alias("doc_id"), F.col("doc.text").alias("text")))
    kept = (
        groups.select(F.col("doc_id").alias("row"), "component_id")
        .join(numbered.select("row", F.col("doc.doc_id").alias("doc_id")), "row")
        .groupBy("component_id")
        .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first"))
        .select(F.col("first.row").alias("row"))
    )
    return numbered.join(kept, "row", "left_semi").select("doc.*")
