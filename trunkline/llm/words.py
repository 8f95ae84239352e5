"""Hashes of words and word sequences of whole texts, computed for many texts at once.

Words are maximal runs of anything but ASCII white space, taken from UTF-8 bytes.  A word's hash is a
polynomial in its bytes modulo 2**64, mixed at the end; a sequence combines its words' hashes by order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = np.uint64(0x9E3779B97F4A7C15)
# Texts hashed at once, in bytes: the working arrays then stay in the processor's caches.
CHUNK_BYTES = 1 << 19


@lru_cache(maxsize=4)
def _powers(bits: int) -> np.ndarray:
    """The first ``2 ** bits`` powers of the base."""
    steps = np.full(1 << bits, _BASE)
    steps[0] = 1
    return np.cumprod(steps)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_words(data: np.ndarray, offsets: np.ndarray, fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts ``data[offsets[i]:offsets[i + 1]]``, and each text's first
    word (with the total at the end)."""
    if fold_case:
        data = data | (((data >= 65) & (data <= 90)).astype(np.uint8) << 5)
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = (data != 32) & ((data < 9) | (data > 13))
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = offsets[:-1]
    begins[cuts] = inside[cuts]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    ends = np.append(starts[1:], len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, ends - starts)
    terms = (data[starts[0] :].astype(np.uint64) + np.uint64(1)) * inside[starts[0] : -1]
    terms *= _powers(max(12, int((ends - starts).max()).bit_length()))[place]
    return mix(np.add.reduceat(terms, starts - starts[0])), np.searchsorted(starts, offsets)


def hash_sequences(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive word hashes."""
    n = max(0, len(words) - length + 1)
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out = out * _BASE + words[i : i + n]
    return mix(out)


def split_by(part: np.ndarray, *columns: np.ndarray) -> Iterator[tuple[int, ...]]:
    """The rows of some arrays by their ``part``, put in order once: each part that occurs, then its
    piece of every array."""
    order = np.argsort(part, kind="stable")
    held, starts = np.unique(part[order], return_index=True)
    pieces = [np.split(column[order], starts[1:]) for column in columns]
    for i, p in enumerate(held.tolist()):
        yield p, *(column[i] for column in pieces)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """Batches of at most ``rows`` rows, so that a task holds few whole texts at once."""
    for batch in batches:
        yield from (batch.slice(i, rows) for i in range(0, len(batch), rows))


def texts_words(texts: pa.Array, fold_case: bool) -> Iterator[np.ndarray]:
    """Word hashes of each text of a binary column, one array per row; a null text has no words."""
    texts = pc.fill_null(texts, b"") if texts.null_count else texts
    kind = np.int64 if pa.types.is_large_binary(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        own = offsets[first : last + 1]
        words, bounds = hash_words(data[own[0] : own[-1]], own - own[0], fold_case)
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield words[a:b]
        first = last
