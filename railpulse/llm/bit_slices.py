"""Exact top-k search by inner product over a bit-sliced index.

The components of a shard's vectors are whole numbers. Bit i of component j of all vectors is one
bitmap, so a number for every vector is a stack of bitmaps, and two such numbers are added with a few
bitmap operations for all vectors at once. A query's scores are sums of the components, chosen by the
bits of its own components. The highest scores are then found from the most significant bitmap down:
vectors with the bit either are all among the highest or leave the others behind. Vectors that stay
equal to the last bitmap have equal scores, and the smallest ids of them are taken.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railpulse.llm.vectors import finite, whole_numbers
from railpulse.session import scratch_path

SCALE = 64
SHARD_VECTORS = 16_384
QUERY_BLOCK = 1024  # queries that are sent to a shard together
AT_ONCE = 4  # queries whose bitmaps are worked on together
GROUP = 4  # components whose sums are made beforehand for every choice of them


def slices(values: np.ndarray) -> np.ndarray:
    """Bitmaps (…, bit, word) of numbers (…, row) that are not negative."""
    bits = max(1, int(values.max(initial=0)).bit_length())
    padded = np.pad(values, [(0, 0)] * (values.ndim - 1) + [(0, -values.shape[-1] % 64)])
    planes = (padded[..., None, :] >> np.arange(bits)[:, None]) & 1
    return np.packbits(planes.astype(np.uint8), axis=-1, bitorder="little").view(np.uint64)


def add(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sums of numbers held as bitmaps (…, bit, word); both have as many bits, the sums one more."""
    shape = np.broadcast_shapes(a.shape, b.shape)
    out = np.empty((*shape[:-2], shape[-2] + 1, shape[-1]), np.uint64)
    carry = np.zeros((*shape[:-2], shape[-1]), np.uint64)
    for i in range(shape[-2]):
        x, y = a[..., i, :], b[..., i, :]
        half = x ^ y
        np.bitwise_xor(half, carry, out=out[..., i, :])
        carry &= half
        carry |= x & y
    out[..., -1, :] = carry
    return out


def choices(components: np.ndarray) -> np.ndarray:
    """The sum of every choice from each ``GROUP`` components: (group, choice, bit, word).

    Bit i of a choice's number says whether component i of the group counts.
    """
    count, bits, words = components.shape
    groups = np.zeros((max(1, -(-count // GROUP)) * GROUP, bits, words), np.uint64)
    groups[:count] = components
    sums = groups.reshape(-1, GROUP, 1, bits, words)
    sums = np.concatenate((np.zeros_like(sums), sums), axis=2)
    while sums.shape[1] > 1:  # two neighbours become one, with the choices of both
        low, high = sums[:, ::2, None, :], sums[:, 1::2, :, None]
        both = add(low, high)
        sums = both.reshape(*both.shape[:2], -1, *both.shape[-2:])
    return sums[:, 0]


def scores(table: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, int]:
    """Inner products of ``weights`` (query, component) with all rows as bitmaps (query, bit, word).

    They are higher by the second result for all rows, so that none is negative.
    """
    planes = int(np.abs(weights).max(initial=0)).bit_length() + 1
    padded = np.zeros((len(weights), len(table) * GROUP), np.int64)
    padded[:, : weights.shape[1]] = weights
    bits = (padded[:, None, :] >> np.arange(planes)[:, None]) & 1
    chosen = (bits.reshape(len(weights), planes, -1, GROUP) << np.arange(GROUP)).sum(-1)
    sums = table[np.arange(len(table)), chosen]  # query, plane, group, bit, word
    while sums.shape[2] > 1:
        if sums.shape[2] % 2:
            sums = np.concatenate((sums, np.zeros_like(sums[:, :, :1])), axis=2)
        sums = add(sums[:, :, ::2], sums[:, :, 1::2])
    sums = sums[:, :, 0]
    # The highest bit of a signed number counts negatively: its sum is taken from the largest possible one.
    shift = ((1 << sums.shape[2]) - 1) << (planes - 1)
    sums[:, -1] = ~sums[:, -1]
    step = 1
    while sums.shape[1] > 1:
        if sums.shape[1] % 2:
            sums = np.concatenate((sums, np.zeros_like(sums[:, :1])), axis=1)
        room = np.zeros((len(sums), sums.shape[1] // 2, step, sums.shape[3]), np.uint64)
        sums = add(np.concatenate((sums[:, ::2], room), axis=2), np.concatenate((room, sums[:, 1::2]), axis=2))
        step *= 2
    return sums[:, 0], shift


def highest(numbers: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Bitmaps (query, word) of the ``rows`` sure to be among the ``k`` highest and of those tied for the rest."""
    sure, tied = np.zeros_like(rows), rows
    for i in reversed(range(numbers.shape[1])):
        having = tied & numbers[:, i]
        enough = np.bitwise_count(sure | having).sum(1, keepdims=True, dtype=np.int64) >= k
        sure, tied = np.where(enough, sure, sure | having), np.where(enough, having, tied & ~numbers[:, i])
    return sure, tied


def set_bits(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def values_at(numbers: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The numbers (bit, word) of some rows, modulo 2**64."""
    bits = (numbers[:64, rows >> 6] >> (rows & 63).astype(np.uint64)) & np.uint64(1)
    return (bits << np.arange(len(bits), dtype=np.uint64)[:, None]).sum(0, dtype=np.uint64).view(np.int64)


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.int64).reshape(rows, -1)


def build_index(vectors: DataFrame, shards: int) -> DataFrame:
    """One row per shard and vector length: its ids in ascending order and its components as bitmaps."""

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by([("vec_id", "ascending")])
        ids = table.column("vec_id").to_numpy()
        values = _matrix(table.column("vector"), len(ids))
        if len(ids) > 1 and (ids[1:] == ids[:-1]).any():
            order = np.lexsort((*values.T[::-1], ids))  # of one id the smallest vector counts
            ids, first = np.unique(ids[order], return_index=True)
            values = values[order][first]
        low = int(values.min(initial=0))
        bitmaps = slices(values.T - low)
        return pa.table(
            {
                "size": table.column("size").slice(0, 1),
                "shard": table.column("shard").slice(0, 1),
                "ids": pa.array([ids.tobytes()], pa.binary()),
                "low": pa.array([low], pa.int64()),
                "bitmaps": pa.array([bitmaps.tobytes()], pa.binary()),
            }
        )

    placed = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    return placed.groupBy("size", "shard").applyInArrow(build, "size int, shard int, ids binary, low long, bitmaps binary")


def search_shard(ids: np.ndarray, low: int, bitmaps: np.ndarray, query_ids: np.ndarray, weights: np.ndarray, k: int):
    """(query_id, vec_id, score) arrays of up to ``k`` rows of a shard for each query, its own id left out."""
    table = choices(bitmaps)
    everything = np.packbits(np.arange(64 * bitmaps.shape[2]) < len(ids), bitorder="little").view(np.uint64)
    found = [[np.empty(0, np.int64)] * 3]
    for start in range(0, len(query_ids), AT_ONCE):
        asked, own = query_ids[start : start + AT_ONCE], weights[start : start + AT_ONCE]
        numbers, shift = scores(table, own)
        rows = np.tile(everything, (len(asked), 1))
        at = np.minimum(np.searchsorted(ids, asked), len(ids) - 1)
        for q in np.flatnonzero(ids[at] == asked):
            rows[q, at[q] >> 6] &= ~(np.uint64(1) << np.uint64(at[q] & 63))
        sure, tied = highest(numbers, rows, k)
        for q, query in enumerate(asked):
            best = set_bits(sure[q])
            best = np.concatenate((best, set_bits(tied[q])[: k - len(best)]))
            # Whole numbers that wrap around alike, as the score itself always has room.
            constant = np.array((low * int(own[q].sum()) - shift) % (1 << 64), np.uint64).view(np.int64)
            found.append([np.full(len(best), query), ids[best], values_at(numbers[q], best) + constant])
    return [np.concatenate(column) for column in zip(*found)]


def top_products(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int = 20, scale: int = SCALE) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest integer inner products for each of ``queries``.

    Both frames have columns vec_id and embedding; each component x counts as ``floor(scale * x)``. A
    query's own id is no result and ties go to the smaller id. Rows without id and vectors that are NULL or
    hold a NULL or non-finite number take no part. Only vectors of one length are compared. Rows that repeat
    an id count once, with the smallest of their vectors. Components so large that a score could exceed 64
    bits count as the largest that cannot. No vectors or no queries give no rows.
    """
    folder = scratch_path(spark, "bit-slices")

    def clean(frame: DataFrame) -> DataFrame:
        size = F.size("embedding")
        bound = F.floor(F.sqrt(F.lit(float(1 << 61)) / F.greatest(size, F.lit(1))))
        return frame.where(F.col("vec_id").isNotNull() & finite("embedding")).select(
            F.col("vec_id").cast("long").alias("vec_id"), size.alias("size"), whole_numbers("embedding", scale, bound).alias("vector")
        )

    usable = clean(vectors)
    shards = max(1, -(-usable.count() // SHARD_VECTORS))
    build_index(usable, shards).write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")
    asked = clean(queries).groupBy("vec_id", "size").agg(F.min("vector").alias("vector"))
    asked = asked.groupBy("vec_id").agg(F.min(F.struct("size", "vector")).alias("v")).select("vec_id", "v.*")
    asked.write.parquet(f"{folder}/queries")
    asked = spark.read.parquet(f"{folder}/queries")
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))

    def search(key: tuple, shard: pa.Table, block: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not shard.num_rows or not block.num_rows:
            return pa.table([pa.array([], pa.int64())] * 3, names)
        row = {name: shard.column(name)[0].as_py() for name in ("size", "ids", "low", "bitmaps")}
        ids = np.frombuffer(row["ids"], np.int64)
        words = -(-len(ids) // 64)
        bitmaps = np.frombuffer(row["bitmaps"], np.uint64)
        bitmaps = bitmaps.reshape(row["size"], -1, words) if row["size"] else np.zeros((0, 1, words), np.uint64)
        weights = _matrix(block.column("vector"), block.num_rows)
        found = search_shard(ids, row["low"], bitmaps, block.column("vec_id").to_numpy(), weights, k)
        return pa.table([pa.array(column, pa.int64()) for column in found], names)

    # Every block of queries meets every shard once; a task holds one of each at a time.
    units = ["size", "shard", "block"]
    sent = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    spread = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    )
    hits = sent.groupBy(*units).cogroup(spread.groupBy(*units)).applyInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
