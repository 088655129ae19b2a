"""Approximate nearest neighbours by cosine with small-world graphs, one per shard.

Equal vectors are one node that keeps its smallest ids, so copies in any number
cost nothing.  Nodes are dealt to shards of bounded size; each shard is a
hierarchy of navigable graphs kept as flat arrays of neighbour numbers.  Every
query descends each shard's graph, and the shards' results are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.llm.tables import stored

SHARD_NODES = 4096
# Neighbours per node; the ground layer has twice as many.
LINKS = 16
# Neighbours considered for a node's links, and nodes kept in view during a search.
CONSIDERED = 64
IN_VIEW = 96


class Graph(NamedTuple):
    """Unit vectors, and per layer, ground first: its nodes and their neighbours [node, slot], -1 for none."""

    vectors: np.ndarray
    layers: list[tuple[np.ndarray, np.ndarray]]


def _choose(near: np.ndarray, score: np.ndarray, vectors: np.ndarray, links: int) -> np.ndarray:
    """Of each node's candidates, nearest first, those nearer to it than to any chosen before; then the nearest others."""
    n, wide = near.shape
    chosen = np.zeros((n, wide), bool)
    own = vectors[near]
    between = np.einsum("nid,njd->nij", own, own)
    for k in range(wide):
        blocked = (chosen & (between[:, k] > score[:, k, None])).any(axis=1)
        chosen[:, k] = ~blocked & (chosen.sum(axis=1) < links // 2)
    order = np.argsort(~chosen, axis=1, kind="stable")[:, :links]
    return np.take_along_axis(near, order, axis=1)


def build_graph(vectors: np.ndarray, links: int = LINKS) -> Graph:
    """Layers over ever fewer nodes, each node linked to near and diverse ones in its layer.

    A shard is small enough to compare a node with all others of its layer in
    blocks, so links don't depend on an order of insertion.
    """
    layers, members = [], np.arange(len(vectors))
    while True:
        own, width = vectors[members], (2 if not layers else 1) * links
        wide = min(CONSIDERED, len(members) - 1)
        table = np.full((len(members), 2 * width), -1, np.int32)
        for a in range(0, len(members) if wide > 0 else 0, 256):
            score = own[a:a + 256] @ own.T
            score[np.arange(len(score)), np.arange(a, a + len(score))] = -np.inf
            near = np.argpartition(-score, wide - 1, axis=1)[:, :wide]
            value = np.take_along_axis(score, near, axis=1)
            order = np.argsort(-value, axis=1, kind="stable")
            near, value = np.take_along_axis(near, order, axis=1), np.take_along_axis(value, order, axis=1)
            picked = _choose(near, value, own, width)
            table[a:a + len(score), :picked.shape[1]] = picked
        # Links back, so that no node is out of reach; later ones find the slots full at much-linked nodes.
        to, source = table[:, :width].ravel(), np.repeat(np.arange(len(members)), width)
        to, source = to[to >= 0], source[to >= 0]
        order = np.argsort(to, kind="stable")
        to, source = to[order], source[order]
        slot = width + np.arange(len(to)) - np.searchsorted(to, to)
        table[to[slot < 2 * width], slot[slot < 2 * width]] = source[slot < 2 * width]
        table.sort(axis=1)
        table[:, 1:][table[:, 1:] == table[:, :-1]] = -1
        layers.append((members, table))
        if len(members) <= links:
            return Graph(vectors, layers)
        members = members[::links]  # ids were dealt by hash, so any regular choice is random


def search_graph(graph: Graph, queries: np.ndarray, k: int, in_view: int = IN_VIEW) -> tuple[np.ndarray, np.ndarray]:
    """Nodes [query, k] found for each unit query, nearest first, and their cosines; -1 and -inf where there are fewer."""
    n, each = len(queries), np.arange(len(queries))[:, None]
    start = None
    for depth in range(len(graph.layers) - 1, -1, -1):
        members, table = graph.layers[depth]
        own = graph.vectors[members]
        width = min(len(members), max(k, in_view if depth == 0 else 4))
        if start is None:
            view = np.tile(np.arange(min(width, len(members))), (n, 1))
        else:
            view = np.searchsorted(members, start)
        score = np.einsum("qd,qvd->qv", queries, own[view])
        seen = np.zeros((n, len(members) + 1), bool)
        seen[each, view] = True
        done = np.zeros(view.shape, bool)
        while True:
            open_score = np.where(done, -np.inf, score)
            best = open_score.argmax(axis=1)
            active = np.flatnonzero(open_score[np.arange(n), best] > -np.inf)
            if not len(active):
                break
            done[active, best[active]] = True
            new = table[view[active, best[active]]]
            row = active[:, None]
            new = np.where(seen[row, new], -1, new)
            seen[row, new] = True
            seen[:, -1] = True
            more = np.where(new >= 0, np.einsum("qd,qvd->qv", queries[active], own[new]), -np.inf)
            pad = max(0, width - view.shape[1])
            if pad:
                view = np.pad(view, ((0, 0), (0, pad)))
                score = np.pad(score, ((0, 0), (0, pad)), constant_values=-np.inf)
                done = np.pad(done, ((0, 0), (0, pad)), constant_values=True)
            all_view, all_score = np.concatenate((view[active], new), 1), np.concatenate((score[active], more), 1)
            all_done = np.concatenate((done[active], new < 0), 1)
            keep = np.argpartition(-all_score, width - 1, axis=1)[:, :width]
            view[active], score[active], done[active] = (np.take_along_axis(x, keep, axis=1) for x in (all_view, all_score, all_done))
        order = np.argsort(-score, axis=1, kind="stable")
        view, score = np.take_along_axis(view, order, axis=1), np.take_along_axis(score, order, axis=1)
        start = members[np.where(score > -np.inf, view, view[:, :1])]
    found = np.where(score > -np.inf, start, -1)[:, :k]
    return found, score[:, :k]


def _unit(column: pa.Array) -> np.ndarray:
    vectors = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)
    # Dividing by the largest part first keeps very large and very small vectors finite.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, shard_nodes: int = SHARD_NODES) -> DataFrame:
    """The k nearest of ``vectors`` to each query by cosine, the query's own id left out.

    Both have vec_id (long) and embedding (array of float or double).  Returns
    query_id, rank from 1, vec_id and score; ties go to the smaller vec_id.
    Vectors that are null, zero, of another length than most or hold null or
    non-finite parts take no part; a repeated id counts once per different vector.
    """
    spark = vectors.sparkSession
    usable = F.expr("size(embedding) > 0 and forall(embedding, x -> x is not null and abs(x) < double('Infinity')) and exists(embedding, x -> x <> 0)")
    pick = lambda df: df.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    # Only the k smallest ids of equal vectors and one more, for a query's own, can be in a result.
    copies = Window.partitionBy("part", "embedding").orderBy("vec_id")
    few = pick(vectors).withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(64))).distinct().withColumn(
        "n", F.row_number().over(copies)).where(F.col("n") <= k + 1)
    nodes = stored(few.groupBy("embedding").agg(F.slice(F.array_sort(F.collect_set("vec_id")), 1, k + 1).alias("ids")), "vector-nodes")
    length = nodes.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if length is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size = F.size("embedding") == length["length"]
    shards = -(-length["count"] // shard_nodes)
    placed = nodes.where(size).select(F.pmod(F.xxhash64("embedding"), F.lit(shards)).alias("shard"), F.lit(None).cast("long").alias("query_id"), "ids", "embedding")
    asked = pick(queries).where(size).distinct().select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"), F.col("vec_id").alias("query_id"),
        F.array().cast("array<long>").alias("ids"), "embedding")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts, ids, graph = None, [], [], None
        for batch in batches:
            names = batch.column(0).to_numpy()
            for a, b in zip(*(lambda cut: (np.r_[0, cut], np.r_[cut, len(names)]))(np.flatnonzero(np.diff(names)) + 1), strict=True):
                group = batch.slice(a, b - a)
                if names[a] != shard:
                    shard, parts, ids, graph = names[a], [], [], None
                is_node = group.column(1).is_null().to_numpy(zero_copy_only=False)
                n_nodes = int(is_node.sum())  # nodes come first
                if n_nodes:
                    parts.append(_unit(group.column(3).slice(0, n_nodes)))
                    ids += group.column(2).slice(0, n_nodes).to_pylist()
                for c in range(n_nodes, len(group), 512):
                    if graph is None and parts:
                        graph = build_graph(np.concatenate(parts))
                    part = group.slice(c, min(512, len(group) - c))
                    if graph is None:
                        continue
                    found, _ = search_graph(graph, _unit(part.column(3)), k + 1)
                    rows = [(q, v, node) for q, row in zip(part.column(1).to_pylist(), found.tolist(), strict=True) for node in row if node >= 0
                            for v in ids[node] if v != q]
                    where = {q: i for i, q in enumerate(part.column(1).to_pylist())}
                    units = _unit(part.column(3))
                    score = np.einsum("nd,nd->n", units[[where[r[0]] for r in rows]], graph.vectors[[r[2] for r in rows]]) if rows else []
                    yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
                                                      pa.array(score, pa.float64())], ["query_id", "vec_id", "score"])

    dealt = placed.unionAll(asked).repartition(F.col("shard")).sortWithinPartitions("shard", F.col("query_id").asc_nulls_first())
    found = dealt.mapInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn(
        "rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
