"""Nearest vectors by inner product with one navigable small-world graph per shard.

The nodes of a shard are in descending order of their level, so the nodes of each layer are the
first ones and a layer is one flat array of neighbours. A graph is built layer by layer, many
nodes at a time: they are searched for in the part that stands, linked to their nearest nodes and
linked back. Every query is compared with all nodes of the highest layer of every shard's graph and
walks on from the nearest; the shards' results are merged.

Equal vectors are one node, so copies neither crowd a graph nor cut it into islands. For k
results only the k + 1 smallest ids of equal vectors can ever count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railpulse.session import scratch_path

SHARD_VECTORS = 8192
LINKS = 48  # neighbours of a node in each layer
BEAM = 256  # nodes that a search keeps
FIRST = 64  # nodes that the highest layer may have; in lower ones, the first that are linked to each other
ENTRIES = 32  # nodes from which a search enters the next layer
BATCH = 1024


def _top(scores: np.ndarray, n: int) -> np.ndarray:
    """Columns of the ``n`` highest scores in each row, highest first."""
    return np.argsort(-scores, axis=1, kind="stable")[:, :n]


def _walk(vectors: np.ndarray, links: np.ndarray, targets: np.ndarray, entries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of one layer near to each target, nearest first, and their scores; -1 fills up."""
    rows = np.arange(len(targets))[:, None]
    nodes = entries
    scores = np.where(nodes >= 0, np.einsum("qd,qnd->qn", targets, vectors[nodes]), -np.inf)
    order = _top(scores, beam)
    nodes, scores = nodes[rows, order], scores[rows, order]
    open_ = nodes >= 0
    seen = np.zeros((len(targets), len(links) + 1), bool)  # the last column is for places without a node
    seen[rows, nodes] = True
    active = np.flatnonzero(open_.any(1))
    while len(active):
        own = np.arange(len(active))[:, None]
        a_nodes, a_scores, a_open = nodes[active], scores[active], open_[active]
        ahead = np.argsort(~a_open, axis=1, kind="stable")[:, :4]  # the best four not yet expanded
        expand = np.where(a_open[own, ahead], a_nodes[own, ahead], -1)
        a_open[own, ahead] = False
        near = np.where(expand[:, :, None] >= 0, links[expand], -1).reshape(len(active), -1)
        near = np.sort(near, axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[seen[active[:, None], near]] = -1
        seen[active[:, None], near] = True
        near = -np.sort(-near, axis=1)[:, : max(1, int((near >= 0).sum(1).max(initial=0)))]
        found = np.where(near >= 0, np.einsum("qd,qnd->qn", targets[active], vectors[near]), -np.inf)
        all_nodes, all_scores = np.hstack((a_nodes, near)), np.hstack((a_scores, found))
        all_open = np.hstack((a_open, near >= 0))
        order = _top(all_scores, beam)
        nodes_new, scores_new, open_new = all_nodes[own, order], all_scores[own, order], all_open[own, order]
        if nodes_new.shape[1] > nodes.shape[1]:
            pad = ((0, 0), (0, nodes_new.shape[1] - nodes.shape[1]))
            nodes = np.pad(nodes, pad, constant_values=-1)
            scores = np.pad(scores, pad, constant_values=-np.inf)
            open_ = np.pad(open_, pad, constant_values=False)
        nodes[active], scores[active], open_[active] = nodes_new, scores_new, open_new
        active = active[open_new.any(1)]
    return nodes, scores


def _link(vectors: np.ndarray, links: np.ndarray, nodes: np.ndarray, near: np.ndarray) -> None:
    """Links nodes to the near ones that they can hold, and those back to them."""
    ends = np.repeat(nodes, near.shape[1]), near.ravel()
    real = (ends[1] >= 0) & (ends[0] != ends[1])
    source = np.concatenate((ends[0][real], ends[1][real]))
    target = np.concatenate((ends[1][real], ends[0][real]))
    touched = np.unique(source)
    old = links[touched]
    source = np.concatenate((source, np.repeat(touched, old.shape[1])))
    target = np.concatenate((target, old.ravel()))
    pairs = np.unique(source[target >= 0] << 32 | target[target >= 0])
    source, target = pairs >> 32, pairs & 0xFFFFFFFF
    score = np.concatenate([np.einsum("nd,nd->n", vectors[source[i : i + 65536]], vectors[target[i : i + 65536]]) for i in range(0, len(source), 65536)] or [np.empty(0)])
    order = np.lexsort((-score, source))
    source, target = source[order], target[order]
    place = np.arange(len(source)) - np.searchsorted(source, source)
    # Half of the places go to the nearest nodes, the others to ones spread over the rest.
    size = np.searchsorted(source, source, "right") - np.searchsorted(source, source)
    half = links.shape[1] // 2
    stride = np.maximum(1, (size - half) // half)
    spread = half + (place - half) // stride
    slot = np.where(place < half, place, np.where((place - half) % stride == 0, spread, links.shape[1]))
    keep = slot < links.shape[1]
    links[touched] = -1
    links[source[keep], slot[keep]] = target[keep]


def build_graph(vectors: np.ndarray) -> list[np.ndarray]:
    """Neighbours in each layer, the highest first; layer nodes are the first of ``vectors``.

    The highest layer has no links, as searches score all its nodes.
    """
    sizes = [len(vectors)]
    while sizes[-1] > FIRST:
        sizes.append(sizes[-1] // LINKS)
    layers = [np.full((sizes.pop(), LINKS), -1, np.int64)]
    for size in reversed(sizes):
        links = np.full((size, LINKS), -1, np.int64)
        start = min(FIRST, size)
        scores = vectors[:start] @ vectors[:start].T
        np.fill_diagonal(scores, -np.inf)
        _link(vectors, links, np.arange(start), _top(scores, min(LINKS // 2, start - 1)))
        while start < size:
            stop = min(size, start + min(start, BATCH))
            nodes = np.arange(start, stop)
            entries = descend(vectors, layers, vectors[nodes], ENTRIES)
            entries = np.hstack((entries, np.zeros((len(nodes), 1), np.int64)))
            entries[:, -1] = np.where((entries[:, :-1] == 0).any(1), -1, 0)
            near, _ = _walk(vectors, links, vectors[nodes], entries, BEAM // 2)
            _link(vectors, links, nodes, near[:, : LINKS // 2])
            start = stop
        layers.append(links)
    return layers


def descend(vectors: np.ndarray, layers: list[np.ndarray], targets: np.ndarray, beam: int) -> np.ndarray:
    """Up to ``beam`` nodes near to each target in the lowest of ``layers``, nearest first.

    All nodes of the highest layer are scored, as groups that lie far apart have no links between them.
    """
    entries = _top(targets @ vectors[: len(layers[0])].T, beam)
    for links in layers[1:]:
        entries, _ = _walk(vectors, links, targets, entries[:, :ENTRIES], beam)
    return entries


def _usable(vector: str) -> Column:
    """Whether a vector can be compared: no NULL, no NaN or infinity, not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def build_index(vectors: DataFrame, shards: int) -> DataFrame:
    """One row per shard and vector length: ids, vectors and the layers as flat arrays."""

    def build(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids = table.column("vec_id").to_numpy()
        exact = np.array(table.column("vector").to_pylist(), np.float64).reshape(len(ids), -1)
        shuffled = np.random.default_rng(7).permutation(len(ids))
        ids, exact = ids[shuffled], exact[shuffled]
        # One more component makes all vectors equally long, so that near and similar agree.
        norms = (exact**2).sum(1)
        lifted = np.hstack((exact, np.sqrt(np.maximum(norms.max() - norms, 0))[:, None])).astype(np.float32)
        layers = build_graph(lifted)
        return pa.table(
            {
                "size": pa.array([exact.shape[1]], pa.int32()),
                "shard": table.column("shard").slice(0, 1),
                "ids": pa.array([ids.astype(np.int64).tobytes()], pa.binary()),
                "vectors": pa.array([exact.tobytes()], pa.binary()),
                "lifted": pa.array([lifted.tobytes()], pa.binary()),
                "layers": pa.array([[x.astype(np.int32).tobytes() for x in layers]], pa.list_(pa.binary())),
            }
        )

    placed = vectors.withColumn("size", F.size("vector")).withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    return placed.groupBy("size", "shard").applyInArrow(
        build, "size int, shard int, ids binary, vectors binary, lifted binary, layers array<binary>"
    )


def search_index(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, vec_id, score): up to ``k`` nearest nodes of every shard for each query.

    Each shard's graph is read once and its queries stream past it.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph = None
        for batch in batches:
            ids = batch.column("ids")
            starts = [i for i in range(len(ids)) if ids[i].is_valid]
            for start, stop in zip([0, *starts], [*starts, len(ids)]):
                if start in starts:
                    row = batch.slice(start, 1)
                    own = np.frombuffer(row.column("ids")[0].as_buffer(), np.int64)
                    exact = np.frombuffer(row.column("vectors")[0].as_buffer(), np.float64).reshape(len(own), -1)
                    lifted = np.frombuffer(row.column("lifted")[0].as_buffer(), np.float32).reshape(len(own), -1)
                    layers = [np.frombuffer(x.as_buffer(), np.int32).reshape(-1, LINKS).astype(np.int64) for x in row.column("layers")[0]]
                    graph, start = (own, exact, lifted, layers), start + 1
                for first in range(start, stop, 256):
                    part = batch.slice(first, min(256, stop - first))
                    yield answer(part, *graph)

    def answer(part: pa.RecordBatch, own, exact, lifted, layers) -> pa.RecordBatch:
        targets = np.array(part.column("vector").to_pylist(), np.float64)
        flat = np.hstack((targets, np.zeros((len(targets), 1)))).astype(np.float32)
        nodes = descend(lifted, layers, flat, max(BEAM, 2 * k))
        scores = np.where(nodes >= 0, (targets[:, None, :] * exact[nodes]).sum(2), -np.inf)
        best = _top(scores, k)
        rows = np.arange(len(targets))[:, None]
        nodes, scores = nodes[rows, best], scores[rows, best]
        real = nodes >= 0
        query = np.repeat(part.column("query_id").to_numpy(zero_copy_only=False), real.sum(1))
        return pa.RecordBatch.from_arrays(
            [pa.array(query.astype(np.int64)), pa.array(own[nodes[real]]), pa.array(scores[real])],
            ["query_id", "vec_id", "score"],
        )

    shards = index.select("size", "shard")
    asked = queries.withColumn("size", F.size("vector")).join(shards, "size")
    rows = index.unionByName(asked, allowMissingColumns=True)
    shuffle = max(1, int(index.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return (
        rows.repartition(shuffle, "size", "shard")
        .sortWithinPartitions("size", "shard", F.col("ids").isNull())
        .mapInArrow(found, "query_id long, vec_id long, score double")
    )


def nearest(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest of ``vectors`` for each of ``queries``.

    Both have columns vec_id and embedding; a query's own id is no result. The score is the inner
    product in double precision, ties go to the smaller id. Vectors that are NULL, zero or hold a
    NULL or non-finite number take no part, and only vectors of one length are compared. Rows that
    repeat an id and vector count once. No vectors or no queries give no rows.
    """
    folder = scratch_path(spark, "search")

    def clean(frame: DataFrame) -> DataFrame:
        return frame.where(F.col("vec_id").isNotNull() & _usable("embedding")).select(
            F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector")
        ).distinct()

    copies = Window.partitionBy("vector").orderBy("vec_id")
    clean(vectors).withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).withColumn(
        "node", F.first("vec_id").over(copies)
    ).write.parquet(f"{folder}/vectors")
    rows = spark.read.parquet(f"{folder}/vectors")
    nodes = rows.where("copy = 1").select("vec_id", "vector")
    shards = max(1, -(-nodes.count() // SHARD_VECTORS))
    build_index(nodes, shards).write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")
    asked = clean(queries).withColumnRenamed("vec_id", "query_id")
    hits = search_index(index, asked, k + 1).withColumnRenamed("vec_id", "node")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        hits.join(rows.select("node", "vec_id"), "node")
        .where("vec_id <> query_id")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
