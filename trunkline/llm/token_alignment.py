"""Alignment of two tokenizers over the bytes of the same texts, with corpus-wide link counts.

Tokens of both kinds are intervals of bytes.  Sorted together by start, they fall into groups wherever
a start reaches the running maximum of the ends, and inside a group all overlapping tokens are linked.
How often two ids are linked in the whole corpus tells the usual counterpart of an id from chance.

Neither tokenizer may join a word to the one before it across a single space.  A text is then the
sequence of its words, so each word of a chunk of documents is encoded and aligned once.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain, count

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trunkline.llm.words import small_batches
from trunkline.session import new_run_dir

# A single space between two other characters parts words; it belongs to the word after it.
WORD_BREAK = re.compile(r"(?<=\S) (?=\S)")
WIDE_SPACE = re.compile(r"\s\s|^\s|\s\Z")
# How byte-level tokenizers split texts before they merge bytes.
BYTE_LEVEL_SPLITS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# A chunk of documents ends once it holds so many different words, or so many words in all.
CHUNK_DISTINCT = 500_000
CHUNK_WORDS = 4_000_000

_PLACED = (
    "chunk bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
    "words binary, word_links binary, links array<struct<a: int, b: int, n: bigint>>"
)
_LINK = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64())])
_ARROW = pa.schema([
    *((name, pa.int64()) for name in ("chunk", "doc_id", "n_a", "n_b", "n_groups", "n_links")),
    ("groups_sha256", pa.string()), ("words", pa.binary()), ("word_links", pa.binary()), ("links", pa.list_(_LINK)),
])
_SCORED = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"


def split_words(text: str) -> list[str]:
    """Words of a text, without the space before each."""
    if not text:
        return []
    return WORD_BREAK.split(text) if WIDE_SPACE.search(text) else text.split(" ")


def coalesce_intervals(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of intervals by start, and the group of each in that order: overlapping ones share it."""
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    breaks = np.ones(len(order), bool)
    breaks[1:] = starts[order][1:] >= reach[:-1]
    return order, np.cumsum(breaks) - 1


def overlapping(a_starts: np.ndarray, a_ends: np.ndarray, b_starts: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of overlapping intervals of two gapless sequences, as places in each."""
    first, last = np.searchsorted(b_ends, a_starts, "right"), np.searchsorted(b_starts, a_ends, "left")
    n = last - first
    a = np.repeat(np.arange(len(n)), n)
    return a, np.arange(len(a)) + np.repeat(first - np.cumsum(n) + n, n)


class TokenizerPair:
    """A byte-level tokenizer (A) and a piece tokenizer (B), with the bytes of their tokens."""

    def __init__(self, byte_level: str, pieces: str):
        with open(byte_level, encoding="utf-8") as file:
            self.a_bytes, encoding = byte_level_encoding(json.load(file))
        self.encode_a = encoding.encode_ordinary
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [
            bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)
        ]
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError(f"{pieces} joins words across a space, so texts cannot be aligned word by word")

    def align(self, words: list[str]) -> AlignedWords:
        """Encode and align each word, with a space before it."""
        plain = [b" " + w.encode() for w in words]
        # A gives back every byte, so the ends of the words part its tokens.
        flat = self.encode_a("".join([" " + w for w in words]))
        ends = np.cumsum([len(self.a_bytes[t]) for t in flat])
        until = np.searchsorted(ends, np.cumsum([len(w) for w in plain]), "right")
        a = _Tokens(flat, np.diff(until, prepend=0), self.a_bytes)
        ids = self.b.encode(words, num_threads=1)
        b = _Tokens(list(chain.from_iterable(ids)), np.fromiter(map(len, ids), np.int64, len(ids)), self.b_bytes)
        whole = np.fromiter((x == y == z for x, y, z in zip(a.word_bytes(), b.word_bytes(), plain)), bool, len(words))
        return AlignedWords(whole, a.only(whole), b.only(whole))


def byte_level_encoding(config: dict) -> tuple[list[bytes], tiktoken.Encoding]:
    """Bytes of each token of a byte-level tokenizer file, and an encoder with its ids that takes
    special tokens for plain text."""
    splits, model = config["pre_tokenizer"], config["model"]
    # Printable Latin-1 bytes are written as themselves, the others as the characters from U+0100 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"] for t in config["added_tokens"]}
    ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in model["vocab"].items() if token not in special}
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if splits["type"] != "ByteLevel" or splits["add_prefix_space"] or config["normalizer"] or merged != sorted(merged):
        raise ValueError("only plain byte-level tokenizers whose ids rise in the order of merges can be aligned")
    token_bytes = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        token_bytes[i] = token
    return token_bytes, tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_SPLITS, mergeable_ranks=ranks, special_tokens={})


class _Tokens:
    """Tokens of a list of words: their ids, words and byte lengths."""

    def __init__(self, flat: list[int], per_word: np.ndarray, token_bytes: list[bytes]):
        self.per_word, self.bytes = per_word, list(map(token_bytes.__getitem__, flat))
        self.ids, self.word = np.array(flat, np.int64), np.repeat(np.arange(len(per_word)), per_word)
        self.lengths = np.fromiter(map(len, self.bytes), np.int64, len(flat))

    def word_bytes(self) -> Iterator[bytes]:
        joined = b"".join(self.bytes)
        ends = np.append(0, np.cumsum(self.lengths))[np.append(0, np.cumsum(self.per_word))].tolist()
        return (joined[i:j] for i, j in zip(ends, ends[1:]))

    def only(self, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, words and byte ends of the tokens of some words."""
        kept = whole[self.word]
        return self.ids[kept], self.word[kept], np.cumsum(self.lengths[kept])


class AlignedWords:
    """Numbers, group texts and links of a list of words.  ``whole`` tells which words both tokenizers
    give back byte for byte; the others have no tokens."""

    def __init__(self, whole: np.ndarray, a: tuple, b: tuple):
        n, (a_ids, a_word, a_ends), (b_ids, b_word, b_ends) = len(whole), a, b
        self.whole = whole
        self.n_a, self.n_b = np.bincount(a_word, minlength=n), np.bincount(b_word, minlength=n)
        # Words lie one after the other, and both tokenizers cover the same bytes of each.
        a_starts, b_starts = np.append(0, a_ends)[:-1], np.append(0, b_ends)[:-1]
        order, in_order = coalesce_intervals(np.append(a_starts, b_starts), np.append(a_ends, b_ends))
        group = np.empty(len(order), np.int64)
        group[order] = in_order
        i, j = overlapping(a_starts, a_ends, b_starts, b_ends)
        self.link_word, self.link_a, self.link_b = a_word[i], a_ids[i], b_ids[j]
        self.n_links = np.bincount(self.link_word, minlength=n)

        # Written out, each group lists its A tokens and then its B tokens.
        written = np.argsort(2 * group + (np.arange(len(group)) >= len(a_ids)), kind="stable")
        ids, word, group = np.append(a_ids, b_ids)[written], np.append(a_word, b_word)[written], group[written]
        new_word, new_group = (np.diff(x, prepend=-1) > 0 for x in (word, group))
        new_kind = np.diff(written >= len(a_ids), prepend=True)
        self.n_groups = np.bincount(word[new_group], minlength=n)
        before = np.select([new_word, new_group, new_kind], [0, 1, 2], 3)
        names = id_texts(int(ids.max(initial=0)).bit_length())
        texts = list(map(names.__getitem__, (ids * 4 + before).tolist()))
        ends = np.append(0, np.cumsum(np.bincount(word, minlength=n))).tolist()
        self.text = ["".join(texts[i:j]).encode() for i, j in zip(ends, ends[1:])]


@lru_cache(maxsize=2)
def id_texts(bits: int) -> list[str]:
    """Every id up to that size after nothing, ``;``, ``|`` and ``,``."""
    return [f"{before}{i}" for i in range(1 << bits) for before in ("", ";", "|", ",")]


@lru_cache(maxsize=2)
def tokenizer_pair(byte_level: str, pieces: str) -> TokenizerPair:
    """The worker's tokenizers; relative names are looked up in the folder named by ``TOKENIZER_DIR``."""
    folder = os.environ.get("TOKENIZER_DIR", "")
    return TokenizerPair(os.path.join(folder, byte_level), os.path.join(folder, pieces))


def _close_chunk(chunk: int, docs: list[tuple], words: list[str], pair: TokenizerPair) -> Iterator[pa.RecordBatch]:
    """One row per document with its word numbers, and one with the links of the chunk's words."""
    aligned = [pair.align(words[i : i + 20_000]) for i in range(0, len(words), 20_000)]
    join = lambda name: np.concatenate([getattr(part, name) for part in aligned] or [np.zeros(0, np.int64)])
    whole, n_a, n_b, n_groups, n_links = map(join, ("whole", "n_a", "n_b", "n_groups", "n_links"))
    text = [t for part in aligned for t in part.text]
    times, rows = np.zeros(len(words), np.int64), []
    for doc_id, numbers in docs:
        if not len(numbers) or not whole[numbers].all():
            rows.append((chunk, doc_id, 0, 0, 0, 0, "", b"", None, None))
            continue
        np.add.at(times, numbers, 1)
        sums = [int(x[numbers].sum()) for x in (n_a, n_b, n_groups, n_links)]
        digest = hashlib.sha256(b";".join([text[i] for i in numbers.tolist()])).hexdigest()
        rows.append((chunk, doc_id, *sums, digest, numbers.tobytes(), None, None))
    for i in range(0, len(rows), 1000):
        yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows[i : i + 1000]), _ARROW)], schema=_ARROW)

    codes = join("link_a").astype(np.int64) << 32 | join("link_b").astype(np.int64)
    distinct, number = np.unique(codes, return_inverse=True)
    n = np.bincount(number, np.repeat(times, n_links), len(distinct)).astype(np.int64)
    links = pa.StructArray.from_arrays(
        [pa.array((distinct >> 32).astype(np.int32)), pa.array((distinct & 0xFFFFFFFF).astype(np.int32)), pa.array(n)], fields=list(_LINK)
    )
    word_links = np.concatenate([[len(words)], n_links, number]).astype(np.int32).tobytes()
    alone = [[chunk], [None], *[[None]] * 6, [word_links], pa.ListArray.from_arrays(pa.array([0, len(distinct)], pa.int32()), links)]
    yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, t.type) for c, t in zip(alone, _ARROW)], schema=_ARROW)


def _align_partition(batches: Iterator[pa.RecordBatch], byte_level: str, pieces: str, distinct: int) -> Iterator[pa.RecordBatch]:
    pair, chunk = tokenizer_pair(byte_level, pieces), TaskContext.get().partitionId() << 33
    vocabulary, docs, held = defaultdict(count().__next__), [], 0
    for batch in small_batches(batches):
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            try:
                text = (text.as_py() or b"").decode()
            except UnicodeDecodeError:
                text = ""
            words = split_words(text)
            docs.append((doc_id, np.fromiter(map(vocabulary.__getitem__, words), np.int32, len(words))))
            held += len(words)
            if len(vocabulary) >= distinct or held >= CHUNK_WORDS:
                yield from _close_chunk(chunk, docs, list(vocabulary), pair)
                vocabulary, docs, held, chunk = defaultdict(count().__next__), [], 0, chunk + 1
    if docs:
        yield from _close_chunk(chunk, docs, list(vocabulary), pair)


def _score_chunk(placed: pa.Table, counts: pa.Table) -> pa.Table:
    """Sum the corpus-wide counts of each document's links."""
    links = np.frombuffer(placed["word_links"].drop_null()[0].as_py(), np.int32)
    n_words = int(links[0])
    n_links, number = links[1 : n_words + 1], links[n_words + 1 :]
    count, best = np.zeros((2, len(counts)), np.int64)
    at = counts["at"].to_numpy()
    count[at], best[at] = counts["count"].to_numpy(), counts["is_best"].to_numpy(zero_copy_only=False)
    # Links are listed word by word.
    before = np.append(0, np.cumsum(n_links, dtype=np.int64))
    by_word = [np.diff(np.append(0, np.cumsum(x[number]))[before]) for x in (best, count)]
    docs = placed.filter(placed["words"].is_valid())
    numbers = [np.frombuffer(w.as_py(), np.int32) for w in docs["words"]]
    n_best, count_sum = ([int(x[own].sum()) for own in numbers] for x in by_word)
    kept = [docs[name] for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links")]
    names = [column.split(" ")[0] for column in _SCORED.split(", ")]
    return pa.Table.from_arrays([*kept, pa.array(n_best, pa.int64()), pa.array(count_sum, pa.int64()), docs["groups_sha256"]], names=names)


def _link_counts(links: DataFrame) -> DataFrame:
    """Total of each id pair, and whether it is the highest one of its B id, ties included."""
    totals = links.groupBy("a", "b").agg(F.sum("n").alias("count"))
    highest = totals.groupBy("b").agg(F.max("count").alias("highest"))
    return totals.join(highest, "b").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("is_best"))


def align_documents(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Align the tokens of each text of ``docs(doc_id, text)`` under two tokenizer files.

    A is the ``byte_level`` tokenizer over a space and the text, B the ``pieces`` tokenizer, which adds
    that space itself.  Returns one row per document: numbers of tokens, of groups and of links, the
    links that are the commonest of their B id in the corpus (``n_best``), the corpus-wide counts summed
    over the links (``count_sum``), and a digest of the groups, written ``a1,a2|b1;a3|b2`` in order.

    Texts that are null, empty, not valid UTF-8 or changed by a tokenizer have no tokens: all numbers
    are zero and the digest is empty.  Repeated rows count each; a null id is kept; other columns are
    ignored; no rows give no rows.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
    folder = new_run_dir(spark, "token-alignment")
    align = partial(_align_partition, byte_level=byte_level, pieces=pieces, distinct=CHUNK_DISTINCT)
    texts.mapInArrow(align, _PLACED).write.parquet(folder)
    placed = spark.read.schema(_PLACED).parquet(folder)
    links = placed.where("links is not null").select("chunk", F.posexplode("links").alias("at", "link")).select("chunk", "at", "link.*")
    counts = links.join(_link_counts(links), ["a", "b"]).select(F.col("chunk").alias("of"), "at", "count", "is_best")
    return placed.drop("links").groupBy("chunk").cogroup(counts.groupBy("of")).applyInArrow(_score_chunk, _SCORED)
