"""Removal of passages that occurred before, anywhere in a corpus.

Every window of words belongs to the stretch around its anchor, the lowest-hashed word group inside
it, so equal windows always have equal anchors.  That splits the corpus by content:

1. Stretches are exchanged by anchor, as hashes.  A stretch equal to an earlier one repeats as a whole.
2. An anchor with different surroundings may still hide windows that repeat in part.  The words of
   these stretches form one compressed index per shard, and a backward search finds the earliest
   place of each of their windows.  An anchor with so many surroundings that they would overfill an
   index, as that of a passage on a third of all pages, is split: its windows go to shards one by one,
   each task sending only the earliest of equal ones.
3. Each document drops the words that its repeated windows cover.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from trunkline.llm.fm_index import WordIndex
from trunkline.llm.words import hash_sequences, mix, small_batches, split_by, texts_words
from trunkline.session import materialize

# Stretches that one task compares, and words that one index holds: about 100 MB of memory each.
BLOCK_STRETCHES, SHARD_WORDS = 1_000_000, 500_000
# A stretch: hashes of all its words and of its anchor, its first window and its number of windows.
_STRETCH = np.dtype([("content", "u8"), ("anchor", "u4"), ("first", "u4"), ("windows", "u1")])
_TEXT = np.dtype([("doc", "i8"), ("row", "i8"), ("n", "i4")])
_PLACE = np.dtype([("doc", "i8"), ("row", "i8"), ("first", "i4"), ("windows", "i4"), ("anchor", "u4"), ("crowded", "?")])
_PACKED = "kind int, part int, places binary"
_POWER = np.uint64(0xD6E8FEB86659FD93)


def stretches(words: np.ndarray, length: int) -> np.ndarray:
    """All windows of ``length`` words, as stretches of consecutive windows with one anchor."""
    group = max(1, length // 3)
    hashes = hash_sequences(words, group)
    n, span = len(words) - length + 1, length - group + 1
    if n <= 0:
        return np.zeros(0, _STRETCH)
    # Leftmost smallest hash among the ``span`` groups of each window, by ranges of doubling length.
    at, width = np.arange(len(hashes)), 1
    while width < span:
        step = min(width, span - width)
        left, right = at[: len(at) - step], at[step:]
        at, width = np.where(hashes[right] < hashes[left], right, left), width + step
    first = np.flatnonzero(np.append(True, at[1:n] != at[: n - 1]))
    found = np.empty(len(first), _STRETCH)
    found["first"], found["windows"] = first, np.diff(np.append(first, n))
    found["anchor"] = hashes[at[first]] >> np.uint64(32)
    # Hash of all words of a stretch: a sum of products that depends on each word's place in it.
    sizes = found["windows"].astype(np.int64) + length - 1
    ends = np.cumsum(sizes)
    place = np.arange(ends[-1]) - np.repeat(ends - sizes, sizes)
    powers = np.cumprod(np.full(2 * length, _POWER))
    products = mix(words[np.repeat(first, sizes) + place] ^ powers[place])
    found["content"] = np.add.reduceat(products, ends - sizes)
    return found


def _deal_stretches(batches, length: int, n_blocks: int):
    """Each text's stretches by anchor, packed into one row for each block."""
    held: list[np.ndarray] = []
    texts: list[tuple[int, int]] = []

    def deal() -> pa.RecordBatch:
        sizes = [len(s) for s in held]
        everything, owner = np.concatenate(held), np.repeat(np.arange(len(held)), sizes)
        block = everything["anchor"].astype(np.int64) % n_blocks
        names = np.array(texts, np.int64).reshape(-1, 2)
        rows = []
        for b, part, owners in split_by(block, everything, owner):
            own, counts = np.unique(owners, return_counts=True)
            head = np.empty(len(own), _TEXT)
            head["doc"], head["row"], head["n"] = names[own, 0], names[own, 1], counts
            rows.append((b, part.tobytes(), head.tobytes()))
        held.clear()
        texts.clear()
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))], names=["block", "stretches", "texts"]
        )

    total = 0
    for batch in batches:
        names = zip(batch.column("doc").to_pylist(), batch.column("row").to_pylist())
        for name, words in zip(names, texts_words(batch.column("text"), fold_case=False)):
            found = stretches(words, length)
            if len(found):
                held.append(found)
                texts.append(name)
                total += len(found)
                if total > BLOCK_STRETCHES // 2:
                    yield deal()
                    total = 0
    if held:
        yield deal()


def _packed(kind: int, places: np.ndarray, n_parts: int) -> list[tuple]:
    """Places by their texts, one row for each range of texts."""
    return [(kind, p, own.tobytes()) for p, own in split_by(places["row"] % n_parts, places)]


def _table(rows: list[tuple]) -> pa.Table:
    columns = list(zip(*rows)) or [[], [], []]
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.binary()))], names=["kind", "part", "places"])


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Number of the run of equal keys that each place of sorted columns is in."""
    new = np.zeros(len(keys[0]), bool)
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.cumsum(new)


def _compare_stretches(table: pa.Table, n_parts: int, most_contents: int) -> pa.Table:
    """Places of stretches that repeat as a whole (kind 0), and of those to be searched (kind 1)."""
    found = np.frombuffer(b"".join(table["stretches"].to_pylist()), _STRETCH)
    texts = np.frombuffer(b"".join(table["texts"].to_pylist()), _TEXT)
    owner = np.repeat(np.arange(len(texts)), texts["n"])
    order = np.argsort(found["anchor"], kind="stable")
    run = _runs(found["anchor"][order])
    order = order[np.bincount(run)[run] > 1]
    found, texts = found[order], texts[owner[order]]
    order = np.lexsort((found["first"], texts["row"], texts["doc"], found["content"], found["anchor"]))
    found, texts = found[order], texts[order]
    if not len(found):
        return _table([])
    places = np.empty(len(found), _PLACE)
    places["doc"], places["row"], places["first"], places["windows"] = texts["doc"], texts["row"], found["first"], found["windows"]
    places["anchor"] = found["anchor"]
    content = _runs(found["anchor"], found["content"])
    start = np.searchsorted(content, content)  # the earliest stretch of equal content
    # An input row that occurs twice is one text, so its stretches are as early as themselves.
    earliest = (places["row"] == places["row"][start]) & (places["first"] == places["first"][start])
    anchor = _runs(found["anchor"])
    contents = np.bincount(anchor, np.append(True, content[1:] != content[:-1]))
    search = earliest & (contents[anchor] > 1) & (np.arange(len(start)) == start)
    places["crowded"] = contents[anchor] > most_contents
    return _table(_packed(0, places[~earliest], n_parts) + _packed(1, places[search], n_parts))


def _by_text(table: pa.Table) -> pa.Table:
    """Places of one range of texts, one row for each text."""
    places = np.frombuffer(b"".join(table["places"].to_pylist()), _PLACE)
    places = places[np.lexsort((places["first"], places["row"]))]
    rows, starts = np.unique(places["row"], return_index=True)
    return pa.table({"row": rows, "places": pa.array([p.tobytes() for p in np.split(places, starts[1:])], pa.binary())})


def _single_windows(places: np.ndarray, words: list[np.ndarray], length: int) -> tuple[np.ndarray, ...]:
    """The windows of some stretches one by one: the earliest of equal ones with their hashes and words,
    and the others, which therefore repeat."""
    n = places["windows"]
    single, nth = np.repeat(places, n), np.concatenate([np.arange(k) for k in n])
    single["first"] += nth.astype(np.int32)
    single["windows"] = 1
    hashes = np.concatenate([hash_sequences(w, length) for w in words])
    order = np.lexsort((single["first"], single["row"], single["doc"], hashes))
    new = np.append(True, hashes[order][1:] != hashes[order][:-1])
    first, again = order[new], order[~new]
    at = (np.cumsum([len(w) for w in words]) - [len(w) for w in words]).repeat(n) + nth
    return single[first], hashes[first], np.concatenate(words)[at[first, None] + np.arange(length)], single[again]


def _words_of_stretches(batches, length: int, n_shards: int):
    """The words of the stretches to be searched, packed by shard.  Windows that are already known to
    repeat come without words."""
    for batch in small_batches(batches):
        places, words = [], []
        for wanted, text in zip(batch.column("places").to_pylist(), texts_words(batch.column("text"), fold_case=False)):
            for place in np.frombuffer(wanted, _PLACE):
                places.append(place)
                words.append(text[place["first"] : place["first"] + place["windows"] + length - 1])
        rows = []
        places = np.array(places, _PLACE)
        whole, crowded = np.flatnonzero(~places["crowded"]), np.flatnonzero(places["crowded"])
        shards = mix(places["anchor"][whole].astype(np.uint64)) % np.uint64(n_shards)
        for shard, own in split_by(shards, whole):
            rows.append((shard, places[own].tobytes(), np.concatenate([words[i] for i in own]).tobytes()))
        if len(crowded):
            single, hashes, held, again = _single_windows(places[crowded], [words[i] for i in crowded], length)
            for shard, own, own_words in split_by(hashes % np.uint64(n_shards), single, held):
                rows.append((shard, own.tobytes(), own_words.tobytes()))
            for shard, own in split_by(again["row"] % n_shards, again):
                rows.append((shard, own.tobytes(), b""))
        columns = list(zip(*rows)) or [[], [], []]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.binary(), pa.binary()))], names=["shard", "places", "words"]
        )


def _search_shard(table: pa.Table, length: int, n_parts: int) -> pa.Table:
    """Places of windows that occur earlier in the shard."""
    known = pc.equal(pc.binary_length(table["words"]), 0)
    repeated = np.frombuffer(b"".join(table["places"].filter(known).to_pylist()), _PLACE)
    table = table.filter(pc.invert(known))
    if not len(table):
        return _table(_packed(0, repeated, n_parts))
    places = np.frombuffer(b"".join(table["places"].to_pylist()), _PLACE)
    words = np.frombuffer(b"".join(table["words"].to_pylist()), np.uint64)
    sizes = places["windows"].astype(np.int64) + length - 1
    starts = np.cumsum(sizes) - sizes
    order = np.lexsort((places["first"], places["row"], places["doc"]))  # earlier places come first in the index
    places, sizes, starts = places[order], sizes[order], starts[order]
    ends = np.cumsum(sizes)
    inside = np.arange(ends[-1]) - np.repeat(ends - sizes, sizes)
    index = WordIndex(words[np.repeat(starts, sizes) + inside], sizes)
    windows = places["windows"].astype(np.int64)
    own = np.repeat(np.arange(len(places)), windows)
    nth = np.arange(len(own)) - np.repeat(np.cumsum(windows) - windows, windows)
    at = (np.cumsum(sizes + 1) - sizes - 1)[own] + nth
    again = index.earliest(at, length) < at
    found = places[own[again]]
    found["first"] += nth[again].astype(np.int32)
    found["windows"] = 1
    return _table(_packed(0, np.append(repeated, found), n_parts))


def _drop_repeats(batches, length: int, keep_layout: bool):
    for batch in small_batches(batches):
        kept, total, removed = [], [], []
        for text, places in zip(batch.column("text").to_pylist(), batch.column("_places").to_pylist()):
            words = (text or b"").split()
            total.append(len(words))
            if places:
                places = np.frombuffer(places, _PLACE)
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, places["first"], 1)
                np.add.at(change, places["first"] + places["windows"] + length - 1, -1)
                stay = np.cumsum(change[:-1]) == 0
                words = [w for w, s in zip(words, stay.tolist()) if s]
            removed.append(total[-1] - len(words))
            kept.append(b" ".join(words) if removed[-1] or not keep_layout else text)
        columns = dict(zip(batch.schema.names, batch.columns))
        del columns["_places"]
        columns |= {"text": pa.array(kept, pa.binary()), "n_words": pa.array(total, pa.int64()), "n_removed": pa.array(removed, pa.int64())}
        yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def drop_repeated_passages(docs: DataFrame, length: int = 20, keep_layout: bool = True) -> DataFrame:
    """Drop from the texts of ``docs(doc_id, text, ...)`` all words in runs of ``length`` words that
    occurred before.

    A run occurred before if the same words start earlier in the same text or anywhere in a text with a
    smaller id; what counts is the input, not what is left of it.  Returns all columns, with ``text``
    as the words kept, joined by one space, and adds ``n_words`` and ``n_removed``, replacing columns
    of these names.  With ``keep_layout``, texts that lose nothing stay as they are.

    A null text has no words.  Null ids come before all others.  Texts that share an id are ordered by
    hash, and rows equal in id and text count as one document.  Words are compared by 64-bit hashes.
    """
    docs = docs.drop("n_words", "n_removed").withColumn("text", F.col("text").cast("binary"))
    columns = docs.schema
    docs = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    named = docs.select(F.col("_row").alias("row"), F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(2**63))).alias("doc"), "text")
    # Two anchors in about half a window's words; a text's bytes bound its words.
    most = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // 4
    n_blocks = 1 + most // max(1, length // 4) // BLOCK_STRETCHES
    blocks = named.mapInArrow(
        partial(_deal_stretches, length=length, n_blocks=n_blocks), "block int, stretches binary, texts binary"
    )
    most_contents = 2 * SHARD_WORDS // (3 * length)  # a stretch has half as many words again as a window
    compared = materialize(
        blocks.groupBy("block").applyInArrow(lambda block: _compare_stretches(block, n_blocks, most_contents), _PACKED)
    )
    searched_bytes = compared.where("kind = 1").agg(F.sum(F.octet_length("places"))).first()[0] or 0
    n_shards = 1 + searched_bytes // _PLACE.itemsize // most_contents
    by_text = "row bigint, places binary"
    wanted = compared.where("kind = 1").groupBy("part").applyInArrow(_by_text, by_text)
    words = named.select("row", "text").dropDuplicates(["row"]).join(wanted, "row").mapInArrow(
        partial(_words_of_stretches, length=length, n_shards=n_shards), "shard int, places binary, words binary"
    )
    searched = words.groupBy("shard").applyInArrow(lambda shard: _search_shard(shard, length, n_blocks), _PACKED)
    repeats = compared.where("kind = 0").union(searched).groupBy("part").applyInArrow(_by_text, by_text)
    return (
        docs.join(repeats.toDF("_row", "_places"), "_row", "left")
        .drop("_row")
        .mapInArrow(
            partial(_drop_repeats, length=length, keep_layout=keep_layout),
            StructType(columns.fields + [StructField("n_words", LongType()), StructField("n_removed", LongType())]),
        )
        .withColumn("text", F.col("text").cast("string"))
    )
