"""Vector codes against codebooks made in plain Python."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from railpulse.llm import codes
from railpulse.llm.queries import vector_codes


def plain(rows: list[tuple[int, list[float], object]]) -> list[tuple]:
    """(vec_id, code, error, label_error, sha256); all vectors are equally long and four parts share them evenly."""
    width = len(rows[0][1]) // 4
    parts = {i: [[math.floor(1024 * x) for x in v[p * width : (p + 1) * width]] for p in range(4)] for i, v, _ in rows}
    books = [[parts[i][p] for i in sorted(parts)[:256]] for p in range(4)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(book))

    for _ in range(4):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for own in parts.values():
                members[nearest(own[p], book)[1]].append(own[p])
            books[p] = [[sum(c) // len(c) for c in zip(*members[e])] if e in members else book[e] for e in range(len(book))]
    digest = hashlib.sha256(",".join(str(n) for book in books for entry in book for n in entry).encode()).hexdigest()
    found = {i: [nearest(own[p], books[p]) for p in range(4)] for i, own in parts.items()}
    errors = {i: sum(d for d, _ in f) for i, f in found.items()}
    by_label = defaultdict(int)
    for i, _, label in rows:
        by_label[label] += errors[i]
    return sorted((i, "".join(f"{e:02x}" for _, e in found[i]), errors[i], by_label[label], digest) for i, _, label in rows)


def test_transform_keeps_distances():
    rng = np.random.default_rng(3)
    for width in (1, 3, 16):
        a, b = rng.integers(-1000, 1000, (2, 50, width))
        size = codes.transform(a).shape[1]
        assert (((codes.transform(a) - codes.transform(b)) ** 2).sum(1) == size * ((a - b) ** 2).sum(1)).all()
    assert (np.diff(codes.walsh(8), axis=0) != 0).sum(0).tolist() == list(range(8))


def test_nearest_takes_the_first_of_equal_entries():
    rng = np.random.default_rng(4)
    parts, entries = rng.integers(-3, 3, (500, 5)), rng.integers(-3, 3, (60, 5))
    distances = ((parts[:, None] - entries) ** 2).sum(2)
    code, distance = codes.nearest(parts, entries)
    assert (code == distances.argmin(1)).all() and (distance == distances.min(1)).all()


def test_same_codes_as_the_plain_version(spark):
    rng = np.random.default_rng(9)
    rows = [(int(i), rng.normal(0, 1, 12).round(2).tolist(), [None, 1, 2][i % 3]) for i in range(700, 100, -2)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(5)
    assert sorted(map(tuple, codes.compress(spark, df).collect())) == plain(rows)


def test_rows_that_take_no_part(spark):
    # Made up for the test: broken vectors, a short one and one with very large numbers.
    rows = [(1, [1.0] * 6, "a"), (1, [1.0] * 6, "a"), (2, None, "a"), (3, [1.0, None], "a"), (4, [float("nan")], "a"),
            (5, [0.5], None), (6, [1e30, -1e30], None), (None, [2.0], "b")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string").withColumn("code", F.lit("another code"))
    got = codes.compress(spark, df).collect()
    assert sorted(str(r.vec_id) for r in got) == ["1", "1", "5", "6", "None"]
    assert {r.error for r in got} == {0}  # every distinct vector is an entry of its own
    assert codes.compress(spark, df.limit(0)).count() == 0


def test_stored_vectors(spark, sf_medium):
    stored = spark.read.parquet(f"{sf_medium}/embeddings.parquet").collect()
    want = plain([(r.vec_id, r.embedding, r.label) for r in stored])
    assert sorted(map(tuple, vector_codes(spark, sf_medium).collect())) == want
