"""Nearest neighbours by a hierarchical k-means tree with best-bin-first search.

The tree is fitted on a bounded sample and then holds every row.  A query walks the tree through a
priority queue of nodes, nearest centre first, and visits as many leaves as a calibration on held-out
queries found necessary for the wanted recall, and more while they hold too few rows.  Rows and queries meet leaf by leaf in blocks of
bounded size, and distances are exact.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trunkline.llm.vectors import matrix, usable_vectors
from trunkline.session import materialize

# Rows the tree is fitted and calibrated on; every row is indexed whatever this is.
SAMPLE_ROWS = 20_000
BLOCK_ROWS = 16_384


@dataclass
class Tree:
    """Nodes in depth-first order; a node without children is a leaf."""

    centers: np.ndarray
    children: list[np.ndarray]
    leaf: np.ndarray
    visits: int = 1

    @property
    def n_leaves(self) -> int:
        return int(self.leaf.max()) + 1

    def nearest_leaf(self, x: np.ndarray) -> np.ndarray:
        """The leaf that each row of ``x`` belongs to, going down by the nearest child."""
        node, moving = np.zeros(len(x), np.int64), np.arange(len(x))
        while len(moving):
            for n in np.unique(node[moving]):
                at = moving[node[moving] == n]
                if len(self.children[n]):
                    node[at] = self.children[n][_distances(x[at], self.centers[self.children[n]]).argmin(axis=1)]
            moving = moving[[len(self.children[n]) > 0 for n in node[moving]]]
        return self.leaf[node]

    def best_bins(self, query: np.ndarray, visits: int, sizes: np.ndarray | None = None, least: int = 0) -> list[int]:
        """The first leaves in best-bin-first order: ``visits``, and more until they hold ``least`` rows.

        ``sizes`` are the rows of each leaf."""
        away = ((self.centers - query) ** 2).sum(axis=1)
        queue, found, held = [(0.0, 0)], [], 0
        while queue and (len(found) < visits or held < least):
            _, node = heapq.heappop(queue)
            if not len(self.children[node]):
                found.append(int(self.leaf[node]))
                held += int(sizes[found[-1]]) if sizes is not None else 0
            for child in self.children[node]:
                heapq.heappush(queue, (away[child], int(child)))
        return found


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum(0, (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T)


def _split(x: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Plain k-means: centres and the centre of each row."""
    centers = x[rng.choice(len(x), k, replace=False)]
    for _ in range(rounds):
        own = _distances(x, centers).argmin(axis=1)
        filled = np.unique(own)
        centers = np.array([x[own == c].mean(axis=0) for c in filled])
    return centers, _distances(x, centers).argmin(axis=1)


def fit_tree(sample: np.ndarray, branching: int = 8, leaf_rows: int = 150, recall: float = 0.95, k: int = 10, seed: int = 0) -> Tree:
    """Fit a tree on ``sample`` and widen its leaf visits until they reach ``recall``.

    Recall is measured on up to 500 rows against a brute-force search of the sample.
    """
    rng = np.random.default_rng(seed)
    centers, children, leaf = [sample.mean(axis=0)], [np.zeros(0, np.int64)], [-1]
    todo, n_leaves = [(0, sample)], 0
    while todo:
        node, rows = todo.pop()
        parts, own = _split(rows, branching, rng) if len(rows) > max(leaf_rows, branching) else (rows[:1], None)
        if len(parts) < 2:
            leaf[node], n_leaves = n_leaves, n_leaves + 1
            continue
        children[node] = np.arange(len(centers), len(centers) + len(parts))
        for c, center in enumerate(parts):
            todo.append((len(centers), rows[own == c]))
            centers.append(center)
            children.append(np.zeros(0, np.int64))
            leaf.append(-1)
    tree = Tree(np.array(centers), children, np.array(leaf))

    asked = rng.choice(len(sample), min(500, len(sample)), replace=False)
    away = _distances(sample[asked], sample)
    away[np.arange(len(asked)), asked] = np.inf
    k = min(k, len(sample) - 1)
    if k:
        near, home = np.argpartition(away, k - 1, axis=1)[:, :k], tree.nearest_leaf(sample)
        turn = np.empty((len(asked), tree.n_leaves), np.int64)
        for i, query in enumerate(sample[asked]):
            turn[i, tree.best_bins(query, tree.n_leaves)] = np.arange(tree.n_leaves)
        needed = np.sort(np.take_along_axis(turn, home[near], axis=1), axis=None)
        tree.visits = int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))]) + 1
    return tree


def _to_leaves(batches, tree: Tree):
    for batch in batches:
        leaf = tree.nearest_leaf(matrix(batch.column("embedding"))) if len(batch) else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], names=[*batch.schema.names, "leaf"])


def _to_best_bins(batches, tree: Tree, sizes: np.ndarray, k: int):
    for batch in batches:
        bins = [tree.best_bins(q, tree.visits, sizes, k + 1) for q in matrix(batch.column("embedding"))]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(bins, pa.list_(pa.int64()))], names=[*batch.schema.names, "leaves"]
        )


_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def _nearest_in_block(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    if not len(queries) or not len(rows):
        return _FOUND.empty_table()
    q, x = matrix(queries["embedding"]), matrix(rows["embedding"])
    asked, ids = queries["vec_id"].to_numpy(), rows["vec_id"].to_numpy()
    found = []
    for at in range(0, len(q), 256):
        rough = _distances(q[at : at + 256], x)
        rough[asked[at : at + 256, None] == ids] = np.inf
        kth = np.partition(rough, min(k, len(x)) - 1, axis=1)[:, min(k, len(x)) - 1]
        for i, (row, limit) in enumerate(zip(rough, kth), at):
            # Rounding may swap near ties, so exact distances decide among all that are close.
            close = np.flatnonzero((row <= limit + 1e-9 * (1 + np.abs(limit))) & np.isfinite(row)) if np.isfinite(limit) else np.flatnonzero(np.isfinite(row))
            exact = np.sqrt(((x[close] - q[i]) ** 2).sum(axis=1))
            best = np.lexsort((ids[close], exact))[:k]
            found.append((np.full(len(best), asked[i]), ids[close][best], exact[best]))
    return pa.Table.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], schema=_FOUND)


def nearest_neighbours(table: DataFrame, queries: DataFrame, k: int = 10, recall: float = 0.95) -> DataFrame:
    """The ``k`` nearest rows of ``table(vec_id, embedding)`` found for each row of ``queries``.

    Returns ``query_id, rank, vec_id, score``; ``score`` is the exact Euclidean distance, ties go to
    the smaller id, and a query never finds its own id.  Vectors that are null, zero, not finite or of
    an unusual length take no part on either side.  Repeated rows count once; an id with several
    vectors is several rows, and asks by the smallest of them.  Without rows there are no results.
    """
    rows = materialize(usable_vectors(table).distinct())
    asked = rows.join(queries.select("vec_id").distinct(), "vec_id", "left_semi").groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    n, n_queries = rows.count(), asked.count()
    result = "query_id bigint, rank int, vec_id bigint, score double"
    if not n or not n_queries:
        return rows.sparkSession.createDataFrame([], result)
    picked = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("embedding").toArrow()
    tree = fit_tree(matrix(picked["embedding"]), recall=recall, k=k)

    schema = f"vec_id bigint, embedding {table.schema['embedding'].dataType.simpleString()}, "
    homes = materialize(rows.mapInArrow(partial(_to_leaves, tree=tree), schema + "leaf bigint"))
    leaves = materialize(homes.groupBy("leaf").agg(F.count(F.lit(1)).alias("n")))
    blocks = leaves.select("leaf", F.ceil(F.col("n") / BLOCK_ROWS).alias("blocks"))
    sizes = np.zeros(tree.n_leaves, np.int64)
    for leaf, n_rows in leaves.collect():
        sizes[leaf] = n_rows
    query_blocks = -(-n_queries // BLOCK_ROWS)
    homes = homes.join(blocks, "leaf").select(
        "vec_id", "embedding", "leaf", F.pmod(F.xxhash64("vec_id"), "blocks").alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("part"),
    )
    visits = (
        asked.mapInArrow(partial(_to_best_bins, tree=tree, sizes=sizes, k=k), schema + "leaves array<bigint>")
        .select("vec_id", "embedding", F.explode("leaves").alias("leaf"))
        .join(blocks, "leaf")
        .select(
            "vec_id", "embedding", "leaf", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("block"),
            F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int").alias("part"),
        )
    )
    keys = ["leaf", "block", "part"]
    near = visits.groupBy(*keys).cogroup(homes.groupBy(*keys)).applyInArrow(
        lambda q, x: _nearest_in_block(q, x, k), "query_id bigint, vec_id bigint, score double"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
