"""Document fingerprints: a quartile digest of hashed byte triplets.

All triplets of neighbouring bytes are hashed into buckets and counted. Each bucket is then
written as the quartile in which its count lies, two bits a bucket, after a byte for the
logarithm of the length. Texts that share much have digests that differ in few buckets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from railpulse.llm.text import BLOCK_BYTES, blocks

BUCKET_BITS = 10
BUCKETS = 1 << BUCKET_BITS
FARTHEST = 1.5  # mean difference, in quartiles a bucket, from which the likeness is 0


def _counts(data: np.ndarray) -> np.ndarray:
    """Triplets in each bucket, in parts so that memory stays bounded."""
    total = np.zeros(BUCKETS, np.int64)
    for start in range(0, max(len(data) - 2, 0), BLOCK_BYTES):
        part = data[start : start + BLOCK_BYTES + 2].astype(np.uint32)
        triplets = part[:-2] << np.uint32(16) | part[1:-1] << np.uint32(8) | part[2:]
        total += np.bincount(triplets * np.uint32(2654435761) >> np.uint32(32 - BUCKET_BITS), minlength=BUCKETS)
    return total


@lru_cache(maxsize=8)
def digest(text: str) -> str:
    """Fingerprint of a text in hexadecimal digits; texts under three bytes have empty buckets."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    counts = _counts(data)
    limits = np.partition(counts, [BUCKETS // 4, BUCKETS // 2, 3 * BUCKETS // 4])[[BUCKETS // 4, BUCKETS // 2, 3 * BUCKETS // 4]]
    quartiles = (counts > limits[0]).astype(np.uint8) + (counts > limits[1]) + (counts > limits[2])
    packed = (quartiles.reshape(-1, 4) << np.array([6, 4, 2, 0], np.uint8)).sum(1, dtype=np.uint8)
    length = min(255, round(8 * math.log2(1 + len(data))))
    return f"{length:02x}{packed.tobytes().hex()}"


def likeness(a: str, b: str) -> float:
    """1 for equal fingerprints, down to 0 for those that have nothing in common."""
    if a == b:
        return 1.0
    x, y = (np.frombuffer(bytes.fromhex(s), np.uint8) for s in (a, b))
    quartiles = [(s[1:, None] >> np.array([6, 4, 2, 0], np.uint8) & 3).astype(np.int16) for s in (x, y)]
    apart = np.abs(quartiles[0] - quartiles[1]).sum() / BUCKETS / FARTHEST
    longer = abs(int(x[0]) - int(y[0])) / 255
    return float(max(0.0, 1 - min(1.0, apart + longer)) * 0.999)


def fingerprint(
    frame: DataFrame, texts: dict[str, str], compared: dict[str, tuple[str, str]] | None = None
) -> DataFrame:
    """Replaces text columns by their fingerprints.

    ``texts`` names the fingerprint column of each text column; ``compared`` names columns for
    the likeness of two of those fingerprints. A text that is NULL counts as empty. All other
    columns stay, and repeated rows stay repeated.
    """
    compared = compared or {}
    others = [c for c in frame.columns if c not in texts]
    schema = T.StructType(
        [frame.schema[c] for c in others]
        + [T.StructField(name, T.StringType()) for name in texts.values()]
        + [T.StructField(name, T.DoubleType()) for name in compared]
    )

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, next(iter(texts))):
            columns = [block.column(c).to_pylist() for c in texts]
            rows = [[digest(text or "") for text in row] for row in zip(*columns)]
            prints = dict(zip(texts.values(), zip(*rows)))
            yield pa.RecordBatch.from_arrays(
                [block.column(c) for c in others]
                + [pa.array(prints[name], pa.string()) for name in texts.values()]
                + [pa.array(map(likeness, prints[a], prints[b]), pa.float64()) for a, b in compared.values()],
                schema.names,
            )

    return frame.select(*others, *texts).mapInArrow(digested, schema)
