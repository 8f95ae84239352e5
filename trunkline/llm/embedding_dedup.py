"""Near-duplicate embeddings: every pair above a cosine, by tiles in principal-component order.

Vectors are rotated so that leading dimensions carry the most energy.  Two tiles are compared on the
leading dimensions first; what the others can add is at most the product of the two remainders'
norms, so nearly all pairs stop there.  Tiles are ranges of the first component, and tiles too far
apart on it are never brought together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trunkline.llm.components import connected_components, local_roots
from trunkline.llm.vectors import matrix, usable_vectors
from trunkline.session import materialize

TILE_ROWS = 4096
# Pairs that are looked at together in one task.
BLOCK_PAIRS = 1 << 20
# Bounds are widened by this much, far above rounding errors; the final test is exact.
SLACK = 1e-9
_GRAM = pa.schema([("row", pa.int32()), ("sums", pa.list_(pa.float64()))])
_FOUND = pa.schema([("vec_id", pa.int64()), ("n_links", pa.int64()), ("root", pa.int64())])


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)  # very large or small components must not overflow
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _gram_rows(batches):
    total = 0
    for batch in batches:
        if len(batch):
            unit = _unit(matrix(batch.column(0)))
            total = total + unit.T @ unit
    if np.ndim(total):
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(list(total))], schema=_GRAM)


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """Principal axes of all directions, one per column, most energy first."""
    parts = vectors.select("embedding").mapInArrow(_gram_rows, "row int, sums array<double>")
    sums = parts.select("row", F.posexplode("sums").alias("col", "v")).groupBy("row", "col").agg(F.sum("v").alias("v"))
    cells = sums.toPandas()  # one number per pair of dimensions
    size = int(cells["row"].max()) + 1
    gram = np.zeros((size, size))
    gram[cells["row"], cells["col"]] = cells["v"]
    return np.linalg.eigh((gram + gram.T) / 2)[1][:, ::-1].copy()


def _with_first_component(batches, axis: np.ndarray, edges: np.ndarray, reach: float):
    """Add the first component, the tile whose range holds it, and the last tile within ``reach``."""
    for batch in batches:
        first = _unit(matrix(batch.column("embedding"))) @ axis if len(batch) else np.zeros(0)
        tiles = [np.searchsorted(edges, x, "right").astype(np.int64) for x in (first, first + reach)]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(first), *map(pa.array, tiles)], names=[*batch.schema.names, "first", "tile", "last"]
        )


def close_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, threshold: float, step: int = 16) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of all pairs of unit vectors in ``a`` and ``b`` with a cosine of ``threshold`` or more.

    They come block by block: a block holds few enough pairs for its vectors to be copied."""
    ra, rb = a @ axes, b @ axes
    dims = a.shape[1]
    rest_a, rest_b = ([np.sqrt(np.maximum(0, (m[:, k:] ** 2).sum(axis=1))) for k in range(0, dims + step, step)] for m in (ra, rb))
    for at in range(0, len(a), max(1, BLOCK_PAIRS // len(b))):
        block = slice(at, at + max(1, BLOCK_PAIRS // len(b)))
        dot = ra[block, :step] @ rb[:, :step].T
        i, j = np.nonzero(dot + np.outer(rest_a[1][block], rest_b[1]) >= threshold - SLACK)
        done = step
        if len(i) > dot.size // 8:  # where many pairs are left, one product of whole blocks is cheapest
            dot, done = ra[block] @ rb.T, dims
            i, j = np.nonzero(dot >= threshold - SLACK)
        i, dot = i + at, dot[i, j]
        for k in range(done, dims, step):
            dot += np.einsum("ij,ij->i", ra[i, k : k + step], rb[j, k : k + step])
            n = k // step + 1
            keep = dot + rest_a[n][i] * rest_b[n][j] >= threshold - SLACK
            i, j, dot = i[keep], j[keep], dot[keep]
        # Only what lies within rounding of the threshold needs the exact product.
        linked, near = dot > threshold + SLACK, np.flatnonzero(dot <= threshold + SLACK)
        for part in np.array_split(near, 1 + len(near) * dims // BLOCK_PAIRS):
            linked[part] = np.einsum("ij,ij->i", a[i[part]], b[j[part]]) >= threshold
        yield i[linked], j[linked]


def _compare_tiles(table: pa.Table, axes: np.ndarray, threshold: float) -> pa.Table:
    ids, copies = table["vec_id"].to_numpy(), table["copies"].to_numpy()
    unit, left = _unit(matrix(table["embedding"])), table["is_left"].to_numpy(zero_copy_only=False)
    one_tile = left.all()
    a = np.flatnonzero(left)
    b = a if one_tile else np.flatnonzero(~left)
    if not len(a) or not len(b):
        return _FOUND.empty_table()
    order = np.argsort(ids, kind="stable")  # a component's smallest place is then its smallest id
    place = np.empty(len(ids), np.int64)
    place[order] = np.arange(len(ids))
    links, everyone = np.zeros(len(ids)), np.arange(len(ids))
    root = everyone
    for i, j in close_pairs(unit[a], unit[b], axes, threshold):
        i, j = a[i], b[j]
        if one_tile:
            i, j = i[i < j], j[i < j]
        links += np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        new = root[place[i]] != root[place[j]]
        root = local_roots(len(ids), np.append(place[i[new]], everyone), np.append(place[j[new]], root))
    hit = links > 0
    root = ids[order][root[place]]
    return pa.Table.from_arrays([pa.array(ids[hit]), pa.array(links[hit].astype(np.int64)), pa.array(root[hit])], schema=_FOUND)


def link_near_vectors(table: DataFrame, threshold: float = 0.9, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links and groups among all rows of ``table(vec_id, embedding)``.

    Returns one row per input row: ``n_links``, the other rows whose vectors have a cosine of
    ``threshold`` or more with its own, and ``component_id``, the smallest id reachable by such links.
    Vectors that are null, zero, not finite or of an unusual length link with nothing, and an id that
    repeats counts as several rows of one component.  Equal vectors are compared once for all of their
    rows, and links are counted, never listed, so a huge group costs no more than its different vectors.
    """
    vectors, kind = usable_vectors(table), table.schema["embedding"].dataType.simpleString()
    same = materialize(vectors.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")))
    n = same.count()
    if not n:
        return table.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    axes = principal_axes(same)
    reach = (2 * (1 - threshold)) ** 0.5 + SLACK  # unit vectors with this cosine are no further apart

    def placed(edges: list[float]) -> DataFrame:
        task = partial(_with_first_component, axis=axes[:, 0], edges=np.array(edges), reach=reach)
        return same.mapInArrow(task, f"embedding {kind}, vec_id bigint, copies bigint, first double, tile bigint, last bigint")

    n_tiles = -(-n // tile_rows)
    edges = placed([]).approxQuantile("first", [t / n_tiles for t in range(1, n_tiles)], 0.1 / n_tiles) if n_tiles > 1 else []
    rows = placed(edges)
    # Each tile meets itself and every other tile within reach, on either side: two numbers per tile.
    last = dict(rows.groupBy("tile").agg(F.max("last")).collect())
    far = np.maximum.accumulate([last.get(t, t) for t in range(n_tiles)])
    ranges = [(t, int(np.searchsorted(far, t)), int(far[t])) for t in range(n_tiles)]
    ranges = same.sparkSession.createDataFrame(ranges, "tile bigint, low bigint, high bigint")
    spread = rows.join(ranges, "tile").withColumn("other", F.explode(F.sequence("low", "high"))).select(
        "vec_id", "copies", "embedding", (F.col("tile") <= F.col("other")).alias("is_left"),
        F.least("tile", "other").alias("p"), F.greatest("tile", "other").alias("q"),
    )
    found = materialize(spread.groupBy("p", "q").applyInArrow(
        lambda tiles: _compare_tiles(tiles, axes, threshold), "vec_id bigint, n_links bigint, root bigint"
    ))
    groups = connected_components(found.select("vec_id", "root")).toDF("first_id", "component")
    links = found.groupBy(F.col("vec_id").alias("first_id")).agg(F.sum("n_links").alias("others"))
    classes = same.select("embedding", F.col("vec_id").alias("first_id"), "copies").join(links, "first_id", "left").join(groups, "first_id", "left")
    # Unusable vectors find no class and stay alone.
    return table.select("vec_id", "embedding").join(classes, "embedding", "left").select(
        "vec_id",
        (F.coalesce("others", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        F.coalesce("component", "first_id", "vec_id").alias("component_id"),
    )
