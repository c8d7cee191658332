"""Approximate nearest neighbours by inner product, over graphs built in shards.

The vectors are dealt evenly to shards of about ``shard_rows`` vectors. Each shard
gets a hierarchical navigable small-world graph, kept as flat arrays of neighbour
numbers: sparse upper layers lead a search near its goal, the full lowest layer
finishes it. Every query searches every shard, and the results are merged, so that
no neighbour is lost for lying in a shard that was passed over.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmart.session import new_work_dir

NEAREST = 20
SHARD_ROWS = 8192
# Queries that one task sends through a shard's graph; more of them are split, and the graph is built for each part.
QUERY_ROWS = 16384
DEGREE = 32
BUILD_WIDTH = 64
SEARCH_WIDTH = 128
LAYER_RATIO = 16
EXPAND = 4
QUERY_BLOCK = 512
SEED = 5


def _best_first(vectors, links, queries, entries, width):
    """The ``width`` best nodes that a search from ``entries`` finds for each query, best first.

    In each step, every query follows the links of its ``EXPAND`` best nodes that it
    hasn't followed yet, and keeps the best ``width`` nodes seen. It ends when all
    of these have been followed. Missing nodes have number -1 and score -inf.
    """
    n, rows = len(queries), np.arange(len(queries))[:, None]
    seen = np.zeros((n, len(links) + 1), dtype=bool)  # the last column takes missing links
    seen[:, -1] = True
    seen[rows, entries] = True
    nodes = np.full((n, width), -1)
    scores = np.full((n, width), -np.inf, dtype=np.float32)
    nodes[:, : entries.shape[1]] = entries
    scores[:, : entries.shape[1]] = np.einsum("qed,qd->qe", vectors[entries], queries)
    followed = nodes < 0
    while True:
        waiting = np.where(followed, -np.inf, scores)
        pick = np.argpartition(-waiting, min(EXPAND, width) - 1, axis=1)[:, :EXPAND]
        ready = waiting[rows, pick] > -np.inf
        busy = np.flatnonzero(ready.any(1))
        if not len(busy):
            break
        followed[rows, pick] = True
        found = np.where(ready[busy, :, None], links[nodes[busy[:, None], pick[busy]]], -1).reshape(len(busy), -1)
        found.sort(axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        found[seen[busy[:, None], found]] = -1
        seen[busy[:, None], found] = True
        near = np.einsum("qed,qd->qe", vectors[found], queries[busy])
        near[found < 0] = -np.inf
        all_scores = np.concatenate([scores[busy], near], axis=1)
        best = np.argpartition(-all_scores, width - 1, axis=1)[:, :width]
        take = lambda old, new: np.take_along_axis(np.concatenate([old[busy], new], axis=1), best, axis=1)
        nodes[busy], followed[busy] = take(nodes, found), take(followed, found < 0)
        scores[busy] = np.take_along_axis(all_scores, best, axis=1)
    order = np.argsort(-scores, axis=1, kind="stable")
    return np.take_along_axis(nodes, order, axis=1), np.take_along_axis(scores, order, axis=1)


def _spread(vectors, nodes, scores, degree):
    """For each row, up to ``degree`` of ``nodes`` (best first) that lie in different directions.

    A node is passed over while one closer to it than the row's own vector is
    chosen; places that stay free go to the best of those passed over.
    """
    n, width = nodes.shape
    if width <= degree:
        return nodes
    points = vectors[nodes]
    between = points @ points.transpose(0, 2, 1)
    chosen = np.zeros((n, width), dtype=bool)
    count = np.zeros(n, dtype=np.int64)
    for i in range(width):
        hidden = (chosen & (between[:, i] > scores[:, i, None])).any(1)
        chosen[:, i] = ~hidden & (nodes[:, i] >= 0) & (count < degree)
        count += chosen[:, i]
    order = np.argsort(~chosen, axis=1, kind="stable")[:, :degree]
    return np.take_along_axis(nodes, order, axis=1)


@dataclass(frozen=True)
class Graph:
    """Vectors in the order of their insertion, and each layer's flat neighbour array, lowest layer first."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        entries = np.zeros((len(queries), 1), dtype=np.int64)
        for links in self.layers[:0:-1]:
            entries = _best_first(self.vectors, links, queries, entries, EXPAND)[0][:, :1]
        return _best_first(self.vectors, self.layers[0], queries, entries, width)


def build_graph(vectors: np.ndarray) -> Graph:
    """Build the graph from the top layer down; a layer holds the first vectors of those below it."""
    sizes = [len(vectors)]
    while sizes[-1] > LAYER_RATIO * DEGREE:
        sizes.append(sizes[-1] // LAYER_RATIO)
    layers: list[np.ndarray] = []
    for size in reversed(sizes):
        links = np.full((size, DEGREE), -1)
        above = Graph(vectors, layers) if layers else None
        done = min(size, 2 * DEGREE)
        seeds = vectors[:done] @ vectors[:done].T
        np.fill_diagonal(seeds, -np.inf)
        order = np.argsort(-seeds, axis=1)[:, : done - 1]
        first = _spread(vectors, order, np.take_along_axis(seeds, order, axis=1), DEGREE)
        links[:done, : first.shape[1]] = first
        while done < size:
            new = np.arange(done, min(size, done + min(done, QUERY_BLOCK)))
            points = vectors[new]
            entries = above.search(points, EXPAND)[0][:, :1] if above else np.zeros((len(new), 1), dtype=np.int64)
            entries = np.where(entries < done, entries, 0)
            nodes, scores = _best_first(vectors, links[:done], points, entries, BUILD_WIDTH)
            links[new] = _spread(vectors, nodes, scores, DEGREE)
            _link_back(vectors, links, new)
            done = int(new[-1]) + 1
        layers.insert(0, links)
    return Graph(vectors, layers)


def _link_back(vectors, links, new):
    """Link the neighbours of the ``new`` nodes to them, keeping each node's best and most spread links."""
    target, source = links[new].ravel(), np.repeat(new, links.shape[1])
    target, source = target[target >= 0], source[target >= 0]
    near = np.einsum("ld,ld->l", vectors[target], vectors[source])
    order = np.lexsort((-near, target))
    target, source = target[order], source[order]
    nodes, begin = np.unique(target, return_index=True)
    place = np.arange(len(target)) - np.repeat(begin, np.diff([*begin, len(target)]))
    fits = place < links.shape[1]
    added = np.full((len(nodes), links.shape[1]), -1)
    added[np.searchsorted(nodes, target[fits]), place[fits]] = source[fits]
    both = np.concatenate([links[nodes], added], axis=1)
    scores = np.einsum("ned,nd->ne", vectors[both], vectors[nodes])
    scores[both < 0] = -np.inf
    order = np.argsort(-scores, axis=1, kind="stable")
    both, scores = np.take_along_axis(both, order, axis=1), np.take_along_axis(scores, order, axis=1)
    links[nodes] = _spread(vectors, both, scores, links.shape[1])


def level_norms(vectors: np.ndarray) -> np.ndarray:
    """Vectors with one more component that makes them equally long.

    Between them, nearest and largest inner product are the same, which a graph
    search needs; queries get 0 there, so their products stay as they are.
    """
    squares = np.einsum("nd,nd->n", vectors, vectors, dtype=np.float64)
    return np.column_stack([vectors, np.sqrt(squares.max() - squares)]).astype(np.float32)


def _search_shard(index: pd.DataFrame, queries: pd.DataFrame, nearest: int) -> pd.DataFrame:
    """The ``nearest`` rows of one shard for every query, copies of a vector counted."""
    if index.empty or queries.empty:
        return pd.DataFrame({"query": [], "found": []})
    index = index.sort_values("first_id").sample(frac=1, random_state=SEED)
    exact = np.stack(index["vector"].to_numpy()).astype(np.float64)
    asked = np.stack(queries["vector"].to_numpy()).astype(np.float64)
    copies = index["ids"].to_numpy()
    graph = build_graph(level_norms(exact))
    flat = np.column_stack([asked, np.zeros(len(asked))]).astype(np.float32)
    found = []
    for at in range(0, len(flat), QUERY_BLOCK):
        nodes, _ = graph.search(flat[at : at + QUERY_BLOCK], min(SEARCH_WIDTH, max(len(exact), EXPAND)))
        for query, some in zip(asked[at : at + QUERY_BLOCK], nodes, strict=True):
            some = some[some >= 0]
            scores = exact[some] @ query
            best = sorted((-s, int(i)) for s, n in zip(scores.tolist(), some, strict=True) for i in copies[n])
            found.append([{"order": s, "vec_id": i} for s, i in best[:nearest]])
    return pd.DataFrame({"query": queries["query"].to_numpy(), "found": found})


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite and not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    nearest: int = NEAREST,
    shard_rows: int = SHARD_ROWS,
    query_rows: int = QUERY_ROWS,
) -> DataFrame:
    """For each query, about the ``nearest`` vectors with the largest inner product.

    Both tables have ``vec_id`` and ``embedding``; the result has ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``, the exact inner product. A query
    never finds its own ``vec_id``. Ties go to the smaller id. Every vector is
    indexed, and every query searches all of them, so the work grows with the number
    of queries times the number of shards.

    Rows with a null id or with a vector that is null, empty, zero or holds a null
    or non-finite component take no part, nor do those whose number of components
    isn't the most common one. Repeated rows count once. Equal vectors are one node
    of the graph that keeps the smallest ids; further ids could never be found.
    """
    spark = vectors.sparkSession
    valid = vectors.select("vec_id", F.col("embedding").alias("vector")).where("vec_id IS NOT NULL")
    valid = valid.where(usable(F.col("vector")))
    width = valid.agg(F.mode(F.size("vector"), True)).first()[0] or 0
    valid = valid.where(F.size("vector") == width)
    # One more than asked for, as a query passes over itself.
    place = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    nodes = (
        valid.withColumn("place", place)
        .where(F.col("place") <= nearest + 1)
        .groupBy("vector")
        .agg(F.collect_set("vec_id").alias("ids"), F.min("vec_id").alias("first_id"))
    )
    folder = new_work_dir(spark, "vectors")
    nodes.write.parquet(folder)
    nodes = spark.read.parquet(folder)
    shards = max(1, -(-nodes.count() // shard_rows))

    asking = queries.select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("vector"))
    asking = asking.where("query_id IS NOT NULL").where(usable(F.col("vector")) & (F.size("vector") == width)).distinct()
    asked = asking.groupBy("vector").agg(F.min("query_id").alias("query"))
    blocks = max(1, -(-asked.count() // query_rows))

    def dealt(key: str, parts: int) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")

    def each(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    index = nodes.withColumn("shard", dealt("first_id", shards)).withColumn("block", each(blocks))
    sent = asked.withColumn("block", dealt("query", blocks)).withColumn("shard", each(shards))
    found = (
        index.groupBy("shard", "block")
        .cogroup(sent.groupBy("shard", "block"))
        .applyInPandas(
            lambda left, right: _search_shard(left, right, nearest + 1),
            "query bigint, found array<struct<order: double, vec_id: bigint>>",
        )
    )
    merged = found.groupBy("query").agg(
        F.slice(F.sort_array(F.flatten(F.collect_list("found"))), 1, nearest + 1).alias("found")
    )
    others = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, nearest)
    return (
        asking.join(asked, "vector")
        .join(merged, "query")
        .select("query_id", F.posexplode(others).alias("place", "hit"))
        .select(
            "query_id", (F.col("place") + 1).alias("rank"), F.col("hit.vec_id").alias("vec_id"), (-F.col("hit.order")).alias("score")
        )
    )
