"""Batches of text as numpy arrays: words, hashes of words and hashes of runs of words.

Work is done on blocks of a megabyte of UTF-8, many documents at a time, so a task's
memory does not depend on how many documents it reads. A word is a run of bytes other than
space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 2  # odd, and 3 modulo 4, so that few low bits are lost


def blocks(
    batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slices of the batches that hold at most ``max_bytes`` of text, or one document."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        first = 0
        while first < batch.num_rows:
            limit = ends[first] - sizes[first] + max_bytes
            last = max(first + 1, int(np.searchsorted(ends, limit, "right")))
            yield batch.slice(first, last - first)
            first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that all bits depend on all bits (a bijection)."""
    x = values ^ (values >> U64(30))
    x = x * U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x = x * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=U64) * U64(_BASE))
_powers = {base: np.ones(1, U64) for base in (_BASE, pow(_BASE, -1, 1 << 64))}


def _power(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64, kept between calls."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, U64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each run ``values[start:end]``; equal runs have equal hashes."""
    sums = np.zeros(len(values) + 1, U64)
    np.cumsum(values * _power(_BASE, len(values)), out=sums[1:])
    inverse = _power(pow(_BASE, -1, 1 << 64), len(values) + 1)
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(U64))


@dataclass
class Words:
    """The words of a block: word ``i`` is ``data[starts[i]:ends[i]]``; document ``d`` has
    the words from ``first[d]`` up to ``first[d + 1]`` and the bytes from ``bounds[d]`` on."""

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return run_hashes(_BYTE_VALUES[self.data], self.starts, self.ends)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in a row, and where each begins (with the end of the last); NULL is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds - bounds[0]


def words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of each text; ``lower`` turns A-Z into a-z first."""
    data, bounds = utf8(texts)
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    inside = (data != 32) & ((data < 9) | (data > 13))
    edge = np.zeros(len(data) + 1, bool)  # a word may not cross from one text into the next
    edge[bounds] = True
    before = np.concatenate(([False], inside))
    after = np.concatenate((inside, [False]))
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    return Words(data, bounds, starts, ends, np.searchsorted(starts, bounds))
