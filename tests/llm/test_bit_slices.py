"""Exact top-k search over bitmaps against inner products worked out one by one."""

from __future__ import annotations

import math

import numpy as np
import pytest

from railpulse.llm import bit_slices
from railpulse.llm.queries import highest_products


def plain(vectors: dict[int, list[float]], queries: list[int], k: int) -> list[tuple]:
    whole = {i: [math.floor(64 * x) for x in v] for i, v in vectors.items()}
    rows = []
    for q in queries:
        scores = sorted(
            (-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q])
        )
        rows += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return sorted(rows)


def rows_of(frame) -> list[tuple]:
    return sorted(map(tuple, frame.select("query_id", "rank", "vec_id", "score").collect()))


@pytest.mark.parametrize("shard,block", [(16_384, 1024), (40, 7)])
def test_finds_the_same_rows(spark, monkeypatch, shard, block):
    monkeypatch.setattr(bit_slices, "SHARD_VECTORS", shard)
    monkeypatch.setattr(bit_slices, "QUERY_BLOCK", block)
    rng = np.random.default_rng(5)
    vectors = {int(i): rng.normal(0, 1, 6).round(1).tolist() for i in range(0, 900, 3)}  # rounded, so scores tie
    vectors |= {1000 + i: v for i, v in enumerate([[0.0] * 6, [1e5, -1e5, 3.0, 0.0, 0.0, 0.5], [2.0, 1.0], [-1.5, 0.25]])}
    df = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    queries = [i for i in vectors if i % 20 == 0 or i >= 1000]
    got = bit_slices.top_products(spark, df, df.where("vec_id % 20 = 0 OR vec_id >= 1000"), 7)
    assert rows_of(got) == plain(vectors, queries, 7)


def test_rows_that_take_no_part(spark):
    # Made up for the test: missing and broken vectors, a repeated row and an id with two vectors.
    rows = [
        (0, [1.0, 2.0], "x"), (0, [1.0, 2.0], "x"), (1, [3.0, 1.0], "y"), (1, [2.0, 1.0], "y"), (2, None, None),
        (3, [1.0, None], ""), (4, [float("nan"), 1.0], ""), (5, [float("inf"), 1.0], ""), (None, [1.0, 1.0], ""), (6, [], ""),
    ]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    got = bit_slices.top_products(spark, df, df, 3)
    assert rows_of(got) == plain({0: [1.0, 2.0], 1: [2.0, 1.0]}, [0, 1], 3)
    assert bit_slices.top_products(spark, df.limit(0), df, 3).count() == 0
    assert bit_slices.top_products(spark, df, df.limit(0), 3).count() == 0


def test_stored_vectors(spark, sf_medium):
    stored = spark.read.parquet(f"{sf_medium}/embeddings.parquet").collect()
    vectors = {r.vec_id: r.embedding for r in stored}
    assert rows_of(highest_products(spark, sf_medium)) == plain(vectors, [i for i in vectors if i % 20 == 0], 20)
