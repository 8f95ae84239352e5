"""Exact top-k search by inner product over integer term weights, block at a time.

Rows are put in an order that brings similar ones together, and cut into blocks of neighbours.  A
block knows the largest and smallest weight of each term, so the sum of a query's best cases over the
terms bounds every score inside.  A query takes the blocks by falling bound and stops where the bound
lies below its k-th best score (Mallia et al., "Faster Learned Sparse Retrieval with Block-Max
Pruning").  Nothing is approximate; bounds only save work, and save little where the weights of a
block spread widely, as those of dense vectors do.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trunkline.llm.vectors import matrix
from trunkline.session import materialize

BLOCK_ROWS = 64
# Rows and queries that meet in one task.
SHARD_ROWS = 1 << 16
PART_QUERIES = 1 << 14
# With weights up to this size, scores of 64 terms fit a 64-bit integer.
MAX_WEIGHT = 1 << 28

_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def cut_blocks(x: np.ndarray, rows: int = BLOCK_ROWS) -> list[np.ndarray]:
    """Blocks of at most ``rows`` row numbers, by halving on the term whose weights spread most."""
    todo, blocks = [np.arange(len(x))], []
    while todo:
        at = todo.pop()
        if len(at) <= rows:
            blocks.append(at)
            continue
        spread = x[at].var(axis=0).argmax()
        at, half = at[np.argsort(x[at, spread], kind="stable")], len(at) // 2
        todo += [at[half:], at[:half]]
    return blocks


class TopScores:
    """The ``k`` best (score, id) pairs of each query so far, ties to the smaller id."""

    def __init__(self, n: int, k: int):
        self.k, self.kth = k, np.full(n, -np.inf)
        self.query, self.ids, self.scores = np.zeros((3, 0), np.int64)

    def add(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        query, ids, scores = (np.concatenate(c) for c in ((self.query, query), (self.ids, ids), (self.scores, scores)))
        order = np.lexsort((ids, -scores, query))
        query, ids, scores = query[order], ids[order], scores[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = rank < self.k
        self.query, self.ids, self.scores = query[kept], ids[kept], scores[kept]
        self.kth[query[rank == self.k - 1]] = scores[rank == self.k - 1]


def search_blocks(queries: np.ndarray, asked: np.ndarray, x: np.ndarray, ids: np.ndarray, k: int) -> TopScores:
    """The ``k`` rows of ``x`` with the highest products for each query, but for rows of its own id."""
    peak = x.shape[1] * float(np.abs(x).max(initial=0)) * float(np.abs(queries).max(initial=0))
    exact = np.float64 if peak < 2**53 else np.int64
    queries, x = queries.astype(exact), x.astype(exact)
    blocks = cut_blocks(x)
    high, low = (np.array([pick(x[b], axis=0) for b in blocks]) for pick in (np.max, np.min))
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    turns = np.argsort(-bounds, axis=1, kind="stable")
    best, first, width = TopScores(len(queries), k), 0, 1
    while first < len(blocks):
        # The next blocks of every query, in ever longer steps; queries that share a block score it together.
        wave = turns[:, first : first + width]
        who, turn = np.nonzero(np.take_along_axis(bounds, wave, axis=1) >= best.kth[:, None])
        if not len(who):
            break
        block = wave[who, turn]
        order = np.argsort(block, kind="stable")
        firsts = np.flatnonzero(np.diff(block[order], prepend=-1))
        found = []
        for own, number in zip(np.split(who[order], firsts[1:]), block[order][firsts]):
            rows = blocks[number]
            scores = queries[own] @ x[rows].T
            i, j = np.nonzero((scores >= best.kth[own, None]) & (ids[rows] != asked[own, None]))
            found.append((own[i], ids[rows[j]], scores[i, j].astype(np.int64)))
        best.add(*(np.concatenate(c) for c in zip(*found)))
        first, width = first + width, 2 * width
    return best


def _search_shard(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    if not len(queries) or not len(rows):
        return _FOUND.empty_table()
    x, ids = matrix(rows["weights"], np.int64), rows["vec_id"].to_numpy()
    parts = []
    for at in range(0, len(queries), 512):
        some = queries.slice(at, 512)
        asked = some["vec_id"].to_numpy()
        best = search_blocks(matrix(some["weights"], np.int64), asked, x, ids, k)
        parts.append(pa.Table.from_arrays([pa.array(c) for c in (asked[best.query], best.ids, best.scores)], schema=_FOUND))
    return pa.concat_tables(parts)


def top_products(table: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows of ``table(vec_id, weights)`` with the highest inner product for each query.

    ``weights`` are arrays of integers, one per term; missing terms at the end weigh nothing.  Returns
    ``query_id, rank, vec_id, score``, ties to the smaller id; fewer rows than ``k`` are all found, and
    a query never finds its own id.  Rows with a null id, null weights, a null weight or one beyond
    ``MAX_WEIGHT`` take no part on either side.  Repeated rows count once; an id with several weights
    is several rows, and asks by the smallest of them.  Without rows there are no results.
    """
    w = F.col("weights")
    fit = F.col("vec_id").isNotNull() & F.forall(w, lambda v: v.isNotNull() & v.between(-MAX_WEIGHT, MAX_WEIGHT))
    typed = [F.col("vec_id").cast("bigint"), w.cast("array<bigint>").alias("weights")]
    rows, asked = (side.select(typed).where(fit) for side in (table, queries))
    # Of equal weights, only the smallest ids can be among the first k, a query's own aside.
    alike = F.row_number().over(Window.partitionBy("weights").orderBy("vec_id"))
    rows = rows.distinct().withColumn("alike", alike).where(F.col("alike") <= k + 1)
    asked = asked.groupBy("vec_id").agg(F.min("weights").alias("weights"))
    rows, asked = materialize(rows), materialize(asked)
    n, terms = rows.agg(F.count(F.lit(1)), F.max(F.size("weights"))).first()
    n_asked, asked_terms = asked.agg(F.count(F.lit(1)), F.max(F.size("weights"))).first()
    if not n or not n_asked:
        return rows.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")

    terms = F.lit(max(terms, asked_terms, 1))
    padded = F.concat("weights", F.array_repeat(F.lit(0).cast("bigint"), terms - F.size("weights"))).alias("weights")
    shards, parts = -(-n // SHARD_ROWS), -(-n_asked // PART_QUERIES)
    # Neighbours in this order have their strongest term in common.
    peak = F.array_max(F.transform("weights", lambda v: F.abs(v)))
    strongest = F.array_position(F.transform("weights", lambda v: F.abs(v)), peak)
    placed = materialize(
        rows.select("vec_id", padded, strongest.alias("term"), peak.alias("peak"))
        .repartitionByRange(shards, "term", "peak", "vec_id")
        .select("vec_id", "weights", F.spark_partition_id().alias("shard"))
    )
    last = placed.agg(F.max("shard")).first()[0]
    held = placed.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    sent = asked.select("vec_id", padded, F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part")).withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(last)))
    )
    keys = ["shard", "part"]
    found = sent.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(
        lambda q, x: _search_shard(q, x, k), "query_id bigint, vec_id bigint, score bigint"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
