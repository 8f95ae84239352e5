"""Fast whole-text tokenization with a public tokenizer file.

A tokenizer that lower-cases text and never joins it across white space gives a text the ids of its
white-space separated words, one after the other.  Real corpora repeat their words, so each word is
encoded by the library when it is new and its ids are then looked up.  New words never cease, so
they are kept cheap: where the tokenizer parts letters from the punctuation after them, both are
looked up on their own, and plain letters go straight to its model.
"""

from __future__ import annotations

import os
import struct
from functools import lru_cache
from string import ascii_lowercase, punctuation

from tokenizers import Tokenizer

# Words remembered by one Python worker, about 200 bytes each.
MAX_WORDS = 1_000_000

_PUNCTUATION = punctuation.encode()


class WordEncoder(dict):
    """ASCII-lower-cased word (UTF-8 bytes) -> its ids as little-endian unsigned 32-bit integers.

    Once half of the allowed words are held, they become the ``older`` ones and replace those before
    them.  Words still in use are taken over from there.
    """

    def __init__(self, path: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.model_tokens = self.tokenizer.model.tokenize
        self.parts_punctuation = self._parts_punctuation()
        self.older: dict[bytes, bytes] = {}

    def _parts_punctuation(self) -> bool:
        """Whether plain letters reach the model as they are, apart from punctuation after them."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = ascii_lowercase + punctuation
        if splitter is None or normalizer is not None and normalizer.normalize_str(text) != text:
            return False
        return [part for part, _ in splitter.pre_tokenize_str(text)] == [ascii_lowercase, punctuation]

    def _library_ids(self, text: bytes) -> bytes:
        return pack_ids(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids)

    def _new_word(self, word: bytes) -> bytes:
        if self.parts_punctuation:
            if word.isalpha():
                return pack_ids([token.id for token in self.model_tokens(word.decode())])
            front = word.rstrip(_PUNCTUATION)
            if front != word and front[-1:].isalpha():
                return self[front] + self[word[len(front) :]]
        return self._library_ids(word)

    def __missing__(self, word: bytes) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self._new_word(word)
        if len(self) >= MAX_WORDS // 2:
            self.older = self.copy()
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        """Ids of a whole UTF-8 text, packed four bytes each."""
        if b"<|" in text:  # may hold a special token, which only matches in its own case
            return self._library_ids(text)
        return b"".join(map(self.__getitem__, text.lower().split()))


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=2)
def word_encoder(tokenizer: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file.

    A relative name is looked up in the folder that ``TOKENIZER_DIR`` names on that executor.
    """
    return WordEncoder(os.path.join(os.environ.get("TOKENIZER_DIR", ""), tokenizer))
