"""Connected components of large link tables, and of small ones inside a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trunkline.session import materialize


def _star(links: DataFrame, both_ways: bool) -> DataFrame:
    """Hang the neighbours of each node on the smallest node among them and itself.

    ``both_ways`` moves a node's larger neighbours (large star), else its smaller ones and the node
    itself (small star).
    """
    near = links.union(links.select("b", "a")) if both_ways else links
    near = near.toDF("node", "other")
    least = near.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    joined = near.join(least, "node")
    if both_ways:
        moved = joined.where("other > node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("other").alias("a"), F.col("least").alias("b")).union(least.select("node", "least"))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``: the smallest node it is linked with,
    directly or not.  Links may repeat and point either way; nulls and self-links say nothing.

    Alternates large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce
    and Beyond") until the links are stars around the smallest nodes.  Work per step is linear in the
    links, whatever a node's degree.
    """
    links = links.toDF("a", "b").where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, seen = materialize(links.distinct()), None
    while True:
        links = materialize(_star(_star(links, both_ways=True), both_ways=False))
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            break
        seen = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Component of each of ``n`` nodes under the links ``a[i] - b[i]``: its smallest node."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new
