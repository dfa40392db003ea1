"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

Distances are compared after a Walsh-Hadamard transform, which adds and subtracts whole numbers only.
It multiplies every squared distance by the number of its coefficients, so differences can be squared
and summed coefficient by coefficient. In sequency order the first ones tell most. An entry whose sum
is already above the full distance of a good one is given up, and no entry that could win ever is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.llm.vectors import finite, longest, whole_numbers
from railpulse.session import scratch_path

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
FIRST = 4  # coefficients that are compared with every entry; the others only with those still open
ROWS_AT_ONCE = 2048
BROADCAST_LABELS = 100_000


def walsh(size: int) -> np.ndarray:
    """The Walsh-Hadamard matrix of a power of two, its columns in order of their sign changes."""
    matrix = np.ones((1, 1), np.int64)
    while len(matrix) < size:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    changes = (np.diff(matrix, axis=0) != 0).sum(0)
    return matrix[:, np.argsort(changes)]


def transform(parts: np.ndarray) -> np.ndarray:
    """Coefficients of parts (row, position), filled up with zeros to a power of two."""
    width = parts.shape[1]
    return parts @ walsh(1 << max(0, width - 1).bit_length())[:width]


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry to each part, the first of equal ones, and the squared distance to it."""
    own, book = transform(parts), transform(entries)
    size = own.shape[1]
    sums = sum((own[:, i, None] - book[:, i]) ** 2 for i in range(min(FIRST, size)))
    limit = ((own - book[sums.argmin(1)]) ** 2).sum(1)
    row, entry = np.nonzero(sums <= limit[:, None])
    sums = sums[row, entry]
    for i in range(FIRST, size):
        sums = sums + (own[row, i] - book[entry, i]) ** 2
        still = sums <= limit[row]
        row, entry, sums = row[still], entry[still], sums[still]
    # Rows and, within them, entries are still in ascending order, and every row has one left.
    least = np.minimum.reduceat(sums, np.searchsorted(row, np.arange(len(parts))))
    best = np.flatnonzero(sums == least[row])
    first = best[np.searchsorted(row[best], np.arange(len(parts)))]
    return entry[first], least // size


def _matrices(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of the batches with their vectors as (row, part, position), filled up with zeros."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(start, ROWS_AT_ONCE)
            vectors = part.column("vector")
            sizes = np.diff(vectors.offsets.to_numpy())
            values = np.zeros((part.num_rows, PARTS * width), np.int64)
            values[np.arange(PARTS * width) < sizes[:, None]] = vectors.flatten().to_numpy()
            yield part, values.reshape(-1, PARTS, width)


def better_entries(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks (part, entry, position) with each entry at the mean of its parts, rounded down.

    Every task adds up its own parts, so one row for each number in the codebooks leaves it at most.
    """
    parts, entries, width = books.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for _, values in _matrices(batches, width):
            counted = np.concatenate((values, np.ones((len(values), parts, 1), np.int64)), axis=2)
            for p in range(parts):
                code, _ = nearest(values[:, p], books[p])
                order = np.argsort(code, kind="stable")
                used, starts = np.unique(code[order], return_index=True)
                sums[p, used] += np.add.reduceat(counted[order, p], starts)
        place = np.flatnonzero(np.repeat(sums[:, :, -1] > 0, width + 1))
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums.ravel()[place])], ["place", "total"])

    sums = np.zeros(parts * entries * (width + 1), np.int64)
    found = vectors.select("vector").mapInArrow(totals, "place long, total long")
    # As many rows as the codebooks have numbers, whatever the number of vectors.
    for place, total in found.groupBy("place").agg(F.sum("total")).toLocalIterator():
        sums[place] = total
    sums = sums.reshape(parts, entries, width + 1)
    count = sums[:, :, -1:]
    return np.where(count > 0, sums[:, :, :-1] // np.maximum(count, 1), books)


def encode(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """(vec_id, label, code, error): two hex digits for each part, and the squared distance in all."""
    width = books.shape[2]

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, values in _matrices(batches, width):
            found = [nearest(values[:, p], book) for p, book in enumerate(books)]
            codes = np.stack([code for code, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("vec_id"),
                    part.column("label"),
                    pa.array([row.tobytes().hex() for row in codes], pa.string()),
                    pa.array(sum(distance for _, distance in found), pa.int64()),
                ],
                ["vec_id", "label", "code", "error"],
            )

    label = vectors.schema["label"].dataType.simpleString()
    return vectors.mapInArrow(coded, f"vec_id long, label {label}, code string, error long")


def compress(spark: SparkSession, vectors: DataFrame) -> DataFrame:
    """(vec_id, code, error, label_error, codebooks_sha256) of each row of ``vectors`` (vec_id, embedding, label).

    A component x counts as ``floor(1024 * x)``. ``error`` is the squared distance of a vector to what its
    code stands for and ``label_error`` the sum of it over all rows of the same label, NULL being one. Rows
    whose vector is NULL or holds a NULL or non-finite number are left out. A vector shorter than the longest
    one counts as if zeros followed, as does a length that four parts do not share evenly. Components so large
    that a distance could exceed 64 bits count as the largest that cannot. Repeated rows repeat; rows without
    id stay and come first among those that begin the codebooks. No usable vector gives no rows.
    """
    folder = scratch_path(spark, "codes")
    usable = vectors.where(finite("embedding"))
    width = max(1, -(-longest(usable, "embedding") // PARTS))
    bound = isqrt((1 << 61) // (4 * width * (1 << width.bit_length())))
    usable.select(
        F.col("vec_id").cast("long").alias("vec_id"), "label", whole_numbers("embedding", SCALE, bound).alias("vector")
    ).write.parquet(f"{folder}/vectors")
    stored = spark.read.parquet(f"{folder}/vectors")
    first = [row.vector for row in stored.orderBy("vec_id", "vector").limit(ENTRIES).collect()]
    books = np.zeros((len(first), PARTS * width), np.int64)
    for entry, vector in zip(books, first):
        entry[: len(vector)] = vector
    books = books.reshape(-1, PARTS, width).transpose(1, 0, 2)
    if not first:
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    for _ in range(ROUNDS):
        books = better_entries(stored, books)
    encode(stored, books).write.parquet(f"{folder}/codes")
    codes = spark.read.parquet(f"{folder}/codes")
    totals = codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    if totals.count() <= BROADCAST_LABELS:
        totals = F.broadcast(totals)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(totals, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
