"""Exact similarity join of documents under the Jaccard distance of their word shingles.

Most documents are at distance 1 from any other, so document pivots alone would not part them.  The
join therefore narrows its regions in three steps, none of which can lose a link:

1. A document whose partner exists must share part of its lowest-hashed shingles with other
   documents.  All others are set aside as alone.
2. Among the rest, single shingles are pivots, the rarest first.  Each document goes to the regions of
   as many of its rarest shingles as a partner cannot all lack, and regions that meet are one region.
3. Inside a region documents are pivots.  A pivot takes in all documents within the link distance;
   by the triangle inequality only documents within twice that distance can link to those it took in
   without linking to the pivot, and these boundary documents are compared in turn.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trunkline.llm.components import connected_components
from trunkline.llm.words import hash_sequences, small_batches, split_by, texts_words
from trunkline.session import materialize

# Part of a document's shingles, in percent beyond what a partner may lack, that the first step looks at.
EXTRA_PERCENT = 10
# Shingles that one task compares, and documents that one task joins.
BLOCK_SHINGLES = 1_000_000
REGION_DOCS = 4_000
_BLOCKS = pa.schema([("block", pa.int32()), ("hashes", pa.binary()), ("owners", pa.binary()), ("sizes", pa.binary())])


def shingle_set(words: np.ndarray, length: int) -> np.ndarray:
    """Distinct shingles in ascending hash order; a shorter text is one shingle, an empty one none."""
    return np.unique(hash_sequences(words, min(length, len(words)))) if len(words) else np.zeros(0, np.uint64)


def set_key(shingles: np.ndarray) -> int:
    """One signed 64-bit number for a whole set."""
    weights = np.arange(1, 2 * len(shingles), 2, dtype=np.uint64)
    return int((shingles * weights).sum(dtype=np.uint64).astype(np.int64)) if len(shingles) else 0


def _sets(batches, length: int):
    """Each document's set: its key and its size."""
    for batch in batches:
        sets = (shingle_set(words, length) for words in texts_words(batch.column(1), fold_case=True))
        keys = [(set_key(s), len(s)) for s in sets]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), *(pa.array([k[i] for k in keys], pa.int64()) for i in (0, 1))],
            names=["doc_id", "row", "key", "n"],
        )


def _deal_blocks(owners: list[int], sets: list[np.ndarray], n_blocks: int):
    """Split shingles with their owners by hash, one row for each block."""
    hashes, sizes = np.concatenate(sets), np.array([len(s) for s in sets])
    block = ((hashes & np.uint64(0xFFFFFFFF)) * np.uint64(n_blocks)) >> np.uint64(32)
    place, owner_ids, rows = np.repeat(np.arange(len(sets)), sizes), np.array(owners, np.int64), []
    for b, own_hashes, own_places in split_by(block.astype(np.int32), hashes, place):
        held, counts = np.unique(own_places, return_counts=True)
        rows.append((b, own_hashes.tobytes(), owner_ids[held].tobytes(), counts.astype(np.int32).tobytes()))
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _BLOCKS)], schema=_BLOCKS)


def _lowest_shingles(batches, length: int, percent: int, n_blocks: int):
    """Blocks of the lowest-hashed ``percent`` of each text's shingles; equal sets of a task count once."""
    held: dict[int, np.ndarray] = {}
    total = 0
    for batch in batches:
        for words in texts_words(batch.column(0), fold_case=True):
            shingles = shingle_set(words, length)
            key = set_key(shingles)
            if len(shingles) and key not in held:
                held[key] = shingles[: -(-percent * len(shingles) // 100)].copy()
                total += len(held[key])
                if total > BLOCK_SHINGLES:
                    yield _deal_blocks(list(held), list(held.values()), n_blocks)
                    held, total = {}, 0
    if held:
        yield _deal_blocks(list(held), list(held.values()), n_blocks)


def _keep_sets(batches, length: int):
    """Whole sets of texts, named by their keys."""
    for batch in small_batches(batches):
        wanted = batch.column("key").to_pylist()
        sets = [shingle_set(words, length) for words in texts_words(batch.column("text"), fold_case=True)]
        found = [(key, len(s), s.tobytes()) for key, s in zip(wanted, sets) if set_key(s) == key]
        yield pa.RecordBatch.from_arrays(
            [pa.array([f[i] for f in found], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.binary()))],
            names=["id", "n", "shingles"],
        )


def _whole_sets(batches, n_blocks: int):
    for batch in batches:
        sets = [np.frombuffer(s, np.uint64) for s in batch.column(1).to_pylist()]
        if sets:
            yield _deal_blocks(batch.column(0).to_pylist(), sets, n_blocks)


def _shared(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingles of a block that several owners have: hash, owner and number of owners."""
    read = lambda name, kind: np.concatenate([np.frombuffer(x, kind) for x in table[name].to_pylist()])
    hashes, owners = read("hashes", np.uint64), np.repeat(read("owners", np.int64), read("sizes", np.int32))
    order = np.lexsort((owners, hashes))
    hashes, owners = hashes[order], owners[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1]))
    hashes, owners = hashes[new], owners[new]
    starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
    counts = np.diff(np.append(starts, len(hashes)))
    common = np.repeat(counts, counts)
    keep = common > 1
    return hashes[keep], owners[keep], common[keep]


def _packed(part: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Integer columns as one row of packed values for each part."""
    rows = [(p, *(piece.astype(np.int64).tobytes() for piece in pieces)) for p, *pieces in split_by(part, *columns.values())]
    types = [pa.int64(), *[pa.binary()] * len(columns)]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * len(types), types)], names=["part", *columns])


def _count_shared(table: pa.Table, n_parts: int) -> pa.Table:
    """How many shared shingles each owner has in a block, packed by ranges of owners."""
    owners, counts = np.unique(_shared(table)[1], return_counts=True)
    return _packed(owners % n_parts, keys=owners, counts=counts)


def _sum_shared(table: pa.Table) -> pa.Table:
    keys, counts = (np.frombuffer(b"".join(table[c].to_pylist()), np.int64) for c in ("keys", "counts"))
    keys, place = np.unique(keys, return_inverse=True)
    return pa.table({"key": keys, "shared": np.bincount(place, counts).astype(np.int64)})


def _list_shared(table: pa.Table, n_parts: int) -> pa.Table:
    """The shared shingles of a block with their numbers of owners, packed by ranges of owners."""
    hashes, owners, counts = _shared(table)
    return _packed(owners % n_parts, ids=owners, hashes=hashes.view(np.int64), counts=counts)


def _by_document(table: pa.Table) -> pa.Table:
    """All shared shingles of each document of a range, the rarest first."""
    ids, hashes, counts = (np.frombuffer(b"".join(table[c].to_pylist()), np.int64) for c in ("ids", "hashes", "counts"))
    order = np.lexsort((hashes, counts, ids))
    held, starts = np.unique(ids[order], return_index=True)
    return pa.table({"id": held, "hashes": pa.array([h.tobytes() for h in np.split(hashes[order], starts[1:])], pa.binary())})


def _rarest_shared(batches, percent: int):
    """The shingles whose regions a document joins: so many of its rarest that a partner has one of them."""
    for batch in batches:
        ids, pivots = [], []
        for doc, n, shared in zip(*(c.to_pylist() for c in batch.columns)):
            shared = np.frombuffer(shared, np.int64)
            wanted = n + (-percent * n // 100) + 1 - (n - len(shared))  # shingles without another owner come first
            if wanted > 0:
                ids.append(doc)
                pivots.append(shared[:wanted])
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(pivots, pa.list_(pa.int64()))], names=["id", "pivots"])


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Component of each set (the first place in it) under links of ``percent`` similarity or more."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    own = np.repeat(np.arange(n), sizes)
    _, shingle, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    by_shingle = own[np.argsort(shingle, kind="stable")]
    starts, first = np.cumsum(counts) - counts, np.cumsum(sizes) - sizes
    component, compared = np.arange(n), np.zeros(n, bool)

    def compare(x: int) -> tuple[np.ndarray, np.ndarray]:
        """Link ``x`` with all others; return those it links with and those within twice the distance."""
        held = shingle[first[x] : first[x] + sizes[x]]
        lengths = counts[held]
        at = np.arange(lengths.sum()) + np.repeat(starts[held] - (np.cumsum(lengths) - lengths), lengths)
        common = np.bincount(by_shingle[at], minlength=n)
        union = sizes[x] + sizes - common
        linked = np.flatnonzero(100 * common >= percent * union)
        merged = np.unique(component[linked])
        if len(merged) > 1:
            component[np.isin(component, merged)] = merged[0]
        compared[x] = True
        return linked, np.flatnonzero((100 * common >= (2 * percent - 100) * union) & (common > 0))

    central = np.bincount(own, counts[shingle], n) / np.maximum(sizes, 1)
    taken, boundaries = np.zeros(n, bool), []
    for pivot in np.argsort(-central, kind="stable"):
        if not taken[pivot]:
            linked, near = compare(pivot)
            taken[linked] = True
            boundaries.append((pivot, near))
    for pivot, near in boundaries:
        for x in near[component[near] != component[pivot]]:
            if not compared[x] and component[x] != component[pivot]:
                compare(x)
    return component


def _join_region(table: pa.Table, percent: int) -> pa.Table:
    ids = table["id"].to_numpy()
    order = np.argsort(ids)
    sets = table["shingles"].to_pylist()
    component = link_sets([np.frombuffer(sets[i], np.uint64) for i in order], percent)
    a, b = ids[order], ids[order][component]
    return pa.table({"a": a[a != b], "b": b[a != b]})


def similar_documents(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Group all rows of ``docs(doc_id, text)`` by links of ``percent`` Jaccard similarity or more.

    A text is A-Z lower-cased; its set holds the distinct runs of ``length`` words, or all its words as
    one run if it has fewer.  Returns ``doc_id, n_shingles, component_id`` for each row, the last being
    the smallest id reachable by links.  Rows with a null id link others like any row, and get a null
    component only where no linked row has an id.  Texts that are null or without words have an empty set and
    link with nothing.  Equal sets are joined as one, so copies cost no comparisons; an id that repeats
    gets one row for each of its texts; other columns are ignored.  ``percent`` must be 50 or more.
    Shingles are compared by 64-bit hashes.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
    docs = docs.withColumn("row", F.xxhash64("doc_id", "text"))  # names rows without an id too
    sets = materialize(docs.mapInArrow(partial(_sets, length=length), "doc_id bigint, row bigint, key bigint, n bigint"))
    smallest = [F.min(name).alias(name) for name in ("doc_id", "row")]
    classes = materialize(sets.where("n > 0").groupBy("key", "n").agg(*smallest))
    total = classes.agg(F.sum("n")).first()[0] or 0

    part = 100 - percent + EXTRA_PERCENT
    n_blocks = 1 + total * part // 100 // BLOCK_SHINGLES
    blocks = docs.select("text").mapInArrow(
        partial(_lowest_shingles, length=length, percent=part, n_blocks=n_blocks),
        "block int, hashes binary, owners binary, sizes binary",
    )
    shared = blocks.groupBy("block").applyInArrow(
        lambda block: _count_shared(block, n_blocks), "part bigint, keys binary, counts binary"
    )
    shared = shared.groupBy("part").applyInArrow(_sum_shared, "key bigint, shared bigint")
    rest = classes.join(shared, "key").where(F.col("shared") * 100 >= F.col("n") * EXTRA_PERCENT)

    texts = docs.select("row", "text").join(rest.select("row", "key"), "row")
    whole = texts.mapInArrow(partial(_keep_sets, length=length), "id bigint, n bigint, shingles binary")
    whole = materialize(whole)
    total, n_docs = whole.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    n_blocks = 1 + total // BLOCK_SHINGLES
    blocks = whole.select("id", "shingles").mapInArrow(
        partial(_whole_sets, n_blocks=n_blocks), "block int, hashes binary, owners binary, sizes binary"
    )
    listed = blocks.groupBy("block").applyInArrow(
        lambda block: _list_shared(block, n_blocks), "part bigint, ids binary, hashes binary, counts binary"
    )
    listed = listed.groupBy("part").applyInArrow(_by_document, "id bigint, hashes binary")
    pivots = materialize(
        whole.select("id", "n").join(listed, "id")
        .mapInArrow(partial(_rarest_shared, percent=percent), "id bigint, pivots array<bigint>")
        .select("id", F.explode("pivots").alias("pivot"))
    )
    meet = pivots.join(pivots.groupBy("pivot").agg(F.min("id").alias("least")), "pivot").select("id", "least")
    regions = connected_components(meet.where("id != least").distinct()).toDF("id", "region")

    # A region that is too large for one task is cut into parts, and every two parts meet in a task.
    size = regions.groupBy("region").agg(F.ceil(F.count(F.lit(1)) / REGION_DOCS).alias("parts"))
    own = F.pmod(F.xxhash64("id"), F.col("parts"))
    task = F.when(F.col("parts") > 1, F.col("region")).otherwise(F.pmod(F.xxhash64("region"), F.lit(1 + n_docs // REGION_DOCS)))
    placed = regions.join(size, "region").select(
        "id", (F.col("parts") > 1).alias("cut"), task.alias("task"), own.alias("own"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("other"),
    )
    keys = ["cut", "task", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q")]
    links = whole.select("id", "shingles").join(placed.select("id", *keys), "id").groupBy("cut", "task", "p", "q")
    links = links.applyInArrow(lambda region: _join_region(region, percent), "a bigint, b bigint")
    groups = connected_components(links).toDF("key", "group")
    classes = classes.join(groups, "key", "left").withColumn("group", F.coalesce("group", "key"))
    named = classes.join(classes.groupBy("group").agg(F.min("doc_id").alias("component_id")), "group")
    return sets.join(named.select("key", "n", "component_id"), ["key", "n"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
