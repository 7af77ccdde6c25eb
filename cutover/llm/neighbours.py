"""Approximate nearest neighbours by inner product: a small-world graph per shard.

Vectors are dealt to shards of a bounded size. Each shard builds a hierarchical
navigable small-world graph and keeps it as flat arrays of neighbours, one per
layer. Queries, in blocks, walk the graph of every shard, and the shards' results
are merged. Scores are inner products of the original vectors in double precision.
"""

from __future__ import annotations

import io

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cutover.session import work_root

#: Vectors in a shard, and queries in a block, on average.
SHARD, BLOCK = 8_000, 500
#: Neighbours of a node in a layer; twice as many in the lowest one.
LINKS = 16
#: Each layer above the lowest has one in so many nodes of the layer below.
THINNING = 16
#: A node's neighbours are chosen among so many of its nearest.
CHOICE = 64
#: Nodes that a walk looks around at in one step.
AHEAD = 4
#: Candidates that a walk keeps in the lowest layer.
WIDTH = 160


def _layer(vectors: np.ndarray, links: int) -> np.ndarray:
    """Neighbours of each node (-1: none), in all directions.

    Of a node's nearest, one becomes a neighbour if it is nearer to the node than to
    every neighbour chosen before. Free places go to nodes that chose this one, so that
    it can be reached.
    """
    n = len(vectors)
    out = np.full((n, links), -1, np.int32)
    near = min(CHOICE, n - 1)
    if near <= 0:
        return out
    chosen_by: list[tuple[np.ndarray, np.ndarray]] = []
    for low in range(0, n, 256):
        some = vectors[low : low + 256]
        rows = np.arange(len(some))
        scores = some @ vectors.T
        scores[rows, low + rows] = -np.inf
        top = np.argpartition(-scores, near - 1, axis=1)[:, :near]
        top = np.take_along_axis(top, np.argsort(-np.take_along_axis(scores, top, 1), axis=1, kind="stable"), 1)
        to_node = np.take_along_axis(scores, top, 1)
        between = np.matmul(vectors[top], vectors[top].transpose(0, 2, 1))
        chosen = np.zeros(top.shape, bool)
        for k in range(near):
            closer = (between[:, k, :] > to_node[:, k, None]) & chosen
            chosen[:, k] = ~closer.any(axis=1) & (chosen.sum(axis=1) < links - links // 4)
        row, k = np.nonzero(chosen)
        place = np.arange(len(row)) - np.searchsorted(row, row)
        out[low + row, place] = top[row, k]
        chosen_by.append((top[row, k], low + row))
    target, source = (np.concatenate(x) for x in zip(*chosen_by, strict=True))
    new = (out[target] != source[:, None]).all(axis=1)
    target, source = target[new], source[new]
    order = np.lexsort((-np.einsum("ij,ij->i", vectors[target], vectors[source]), target))
    target, source = target[order], source[order]
    place = (out >= 0).sum(axis=1)[target] + np.arange(len(target)) - np.searchsorted(target, target)
    free = place < links
    out[target[free], place[free]] = source[free]
    return out


def build(ids: np.ndarray, vectors: np.ndarray) -> bytes:
    """The graph of a shard; equal vectors are one node, with the ids of all of them in order.

    Nodes lie in random order, so that each layer is a prefix of the one below.
    For walks, vectors get one more component that gives them equal length: the
    nearest by angle are then the nearest by inner product.
    """
    vectors, node = np.unique(vectors, axis=0, return_inverse=True)
    order = np.random.default_rng(len(vectors)).permutation(len(vectors))
    vectors, node = vectors[order], np.argsort(order)[node.ravel()]
    ids, starts = ids[np.lexsort((ids, node))], np.concatenate([[0], np.cumsum(np.bincount(node))])
    squares = (vectors**2).sum(axis=1)
    level = np.column_stack([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))]).astype(np.float32)
    layers, size = {}, len(vectors)
    while size > THINNING or not layers:
        layers[f"layer{len(layers)}"] = _layer(level[:size], 2 * LINKS if not layers else LINKS)
        size //= THINNING
    buffer = io.BytesIO()
    np.savez(buffer, ids=ids, starts=starts, vectors=vectors, **layers)
    return buffer.getvalue()


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """The inner products of each query with vectors of its own."""
    return np.matmul(vectors, queries[:, :, None])[:, :, 0]


def _walk(links: np.ndarray, vectors: np.ndarray, asked: np.ndarray, entries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` best nodes (-1: none) and their scores that each query finds in a layer from its entries on.

    All queries walk together: each step looks at the neighbours of every query's
    AHEAD best nodes not looked at yet, until none of its ``width`` best is left.
    """
    rows = np.arange(len(asked))[:, None]
    width = max(min(width, len(links)), entries.shape[1])
    seen = np.zeros((len(asked), len(links) + 1), bool)  # the last one stands for no node
    seen[rows, entries] = True
    kept, score = np.full((len(asked), width), -1, np.int64), np.full((len(asked), width), -np.inf, np.float32)
    kept[:, : entries.shape[1]] = entries
    score[:, : entries.shape[1]] = np.where(entries >= 0, _products(asked, vectors[entries]), -np.inf)
    done = score == -np.inf
    while True:
        waiting = np.where(done, -np.inf, score)
        going = np.flatnonzero((waiting > -np.inf).any(axis=1))
        if not len(going):
            return kept, score
        ahead = min(AHEAD, width)
        at = np.argpartition(-waiting[going], ahead - 1, axis=1)[:, :ahead]
        done[going[:, None], at] = True
        near = np.sort(links[kept[going[:, None], at]].reshape(len(going), -1), axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        fresh = (near >= 0) & ~seen[going[:, None], near]
        seen[going[:, None], near] = True
        found = np.where(fresh, _products(asked[going], vectors[near]), -np.inf)
        joined = np.concatenate([score[going], found], axis=1)
        top = np.argpartition(-joined, width - 1, axis=1)[:, :width]
        kept[going] = np.take_along_axis(np.concatenate([kept[going], near], axis=1), top, 1)
        done[going] = np.take_along_axis(np.concatenate([done[going], ~fresh], axis=1), top, 1)
        score[going] = np.take_along_axis(joined, top, 1)


def search(graph: bytes, queries: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query number, id and score of up to ``k`` neighbours that each query finds, its own id left out.

    The walk begins at all nodes of the top layer, and in each layer below at the best ones found above.
    """
    data = np.load(io.BytesIO(graph))
    ids, starts, vectors = data["ids"], data["starts"], data["vectors"]
    layers = [data[f"layer{n}"] for n in range(sum(name.startswith("layer") for name in data.files))]
    small, asked = vectors.astype(np.float32), queries.astype(np.float32)
    kept = np.tile(np.arange(len(layers[-1])), (len(queries), 1))
    for layer in reversed(layers):
        kept, score = _walk(layer, small, asked, kept, max(WIDTH, k + 1))
    query, place = np.nonzero((score > -np.inf) & (kept >= 0))
    node = kept[query, place]
    exact = np.einsum("ij,ij->i", queries[query], vectors[node])
    # Of equal vectors, the k + 1 smallest ids can be among the k nearest others.
    copies = np.minimum(np.diff(starts)[node], k + 1)
    copy = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
    found = ids[np.repeat(starts[node], copies) + copy]
    query, exact = np.repeat(query, copies), np.repeat(exact, copies)
    other = found != own[query]
    query, found, exact = query[other], found[other], exact[other]
    order = np.lexsort((found, -exact, query))
    query, found, exact = query[order], found[order], exact[order]
    first = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[first], found[first], exact[first]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(np.float64)


def nearest(vectors: DataFrame, key: str, vector: str, queries: Column, k: int) -> DataFrame:
    """The ``k`` nearest others of every row that ``queries`` marks: query_id, rank (from 1), vec_id and score.

    Ties go to the smaller id. Vectors that are NULL, zero or hold a NULL or
    non-finite component take no part, nor do rows with a NULL key; all others must be equally long.
    """
    spark = vectors.sparkSession
    work_root(spark)
    wide = F.col(vector).cast("array<double>")
    sound = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(wide, lambda x: x != 0)
    rows = vectors.where(F.col(key).isNotNull() & sound).select(F.col(key).cast("long").alias("id"), wide.alias("v"), queries.alias("asked"))
    total, asked = rows.agg(F.count("*"), F.count_if("asked")).first()
    shards, blocks = max(1, round(total / SHARD)), max(1, round(asked / BLOCK))

    def one(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        return pa.table({"shard": shard["shard"][:1], "graph": pa.array([build(shard["id"].to_numpy(), _matrix(shard["v"]))], pa.binary())})

    dealt = rows.select(F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), "id", "v")
    graphs = dealt.groupBy("shard").applyInArrow(one, "shard int, graph binary").checkpoint()
    block = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int").alias("block")
    held = rows.where("asked").groupBy(block).agg(F.collect_list(F.struct("id", "v")).alias("queries"))
    visits = held.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).join(graphs, "shard")

    def walk(visit: pa.Table) -> pa.Table:
        asking = visit["queries"].combine_chunks().flatten()
        ids = asking.field("id").to_numpy()
        query, found, score = search(visit["graph"][0].as_py(), _matrix(pa.chunked_array([asking.field("v")])), ids, k)
        return pa.table({"query_id": ids[query], "vec_id": found, "score": score})

    found = visits.groupBy("shard", "block").applyInArrow(walk, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
