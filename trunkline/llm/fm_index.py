"""A compressed full-text index over words: backward search on a wavelet matrix.

The index keeps the Burrows-Wheeler transform of its text as one bitmap per bit of a word's number,
each with a directory of ranks.  All searches of a batch advance together, one word a step.
"""

from __future__ import annotations

import numpy as np

_ONE = np.uint64(1)


class _Bits:
    """A bitmap that counts the ones before any position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.frombuffer(packed.tobytes() + bytes(16 - len(packed) % 8), "<u8")
        counts = np.bitwise_count(self.words).astype(np.int64)
        self.before = np.cumsum(counts) - counts

    def rank(self, at: np.ndarray) -> np.ndarray:
        below = (_ONE << (at & 63).astype(np.uint64)) - _ONE
        word = at >> 6
        return self.before[word] + np.bitwise_count(self.words[word] & below)


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by doubling the compared length each round."""
    rank, length = text, 1
    while True:
        following = np.append(rank[length:] + 1, np.zeros(min(length, len(rank)), rank.dtype))
        key = rank * (int(rank.max()) + 2) + following
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank = np.empty(len(text), np.int64)
        rank[order] = np.cumsum(np.append(False, ordered[1:] != ordered[:-1]))
        if rank[order[-1]] == len(text) - 1:
            return order
        length *= 2


class WordIndex:
    """Index over many passages, given as word hashes; no match reaches from one into the next."""

    def __init__(self, passages: np.ndarray, lengths: np.ndarray):
        _, words = np.unique(passages, return_inverse=True)
        # A separator after each passage, smaller than all words and different from one another.
        ends = np.cumsum(lengths + 1) - 1
        self.text = np.zeros(len(words) + len(lengths), np.int64)
        is_word = np.ones(len(self.text), bool)
        is_word[ends] = False
        self.text[is_word] = words + 1
        distinct = self.text + len(lengths)
        distinct[ends] = np.arange(len(lengths))
        self.order = suffix_order(distinct)
        transform = self.text[self.order - 1]
        n_words = int(self.text.max()) + 1
        self.levels = []
        for bit in reversed(range(n_words.bit_length())):
            ones = (transform >> bit) & 1 == 1
            self.levels.append((bit, _Bits(ones), int(len(ones) - ones.sum())))
            transform = np.concatenate([transform[~ones], transform[ones]])
        first = np.cumsum(np.bincount(self.text, minlength=n_words))
        every = np.arange(n_words)
        self.shift = np.append(0, first[:-1]) - self._sink(every, np.zeros(n_words, np.int64))

    def _sink(self, words: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Follow positions through all levels of the matrix, each towards its word."""
        for bit, ones, zeros in self.levels:
            rank = ones.rank(at)
            at = np.where((words >> bit) & 1 == 1, zeros + rank, at - rank)
        return at

    def earliest(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Earliest text position where the ``length`` words at each of ``starts`` occur.

        A search ends early once its only match is the place it came from.
        """
        found = starts.copy()
        active = np.arange(len(starts))
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(self.text))
        for step in reversed(range(length)):
            words = self.text[starts[active] + step]
            low, high = (self.shift[words] + self._sink(words, at) for at in (low, high))
            several = high - low > 1
            active, low, high = active[several], low[several], high[several]
        if len(active):
            # Ranges of equally long matches are equal or apart, so together they are no longer than the text.
            ranges, own = np.unique(low, return_inverse=True)
            ends = np.zeros(len(ranges), np.int64)
            ends[own] = high
            cuts = np.stack([ranges, ends], axis=1).ravel()
            least = np.minimum.reduceat(np.append(self.order, len(self.order)), cuts)[::2]
            found[active] = least[own]
        return found
