"""Toxicity of texts by compression distance.

Two zstandard dictionaries are trained, one on what is typical of toxic text and one on ordinary text.
A window of text is compressed with either; a toxic window gets short with the first and stays long
with the second.  How telling each pair of lengths is comes from labelled texts, and a text is as toxic
as its most telling window.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The largest training sample, in texts of each kind and in bytes of either kind.  Texts are taken whole.
TOXIC_TEXTS, ORDINARY_TEXTS, SAMPLE_BYTES = 3_000, 6_000, 24 << 20
# Bytes of a window.  A longer word is looked at in overlapping windows.
WINDOW, STEP = 40, 28
LENGTHS = 64
GRAM = 4
# Windows that one Python worker remembers.
MAX_WINDOWS = 400_000
# The score from which a text counts as toxic.
DECISION = 0.3


def windows(text: bytes) -> Iterator[bytes]:
    """Distinct words of a text, A-Z lower-cased, long ones in parts."""
    for word in set(text.lower().split()):
        if len(word) <= WINDOW:
            yield word
        else:
            yield from (word[i : i + WINDOW] for i in range(0, len(word) - WINDOW + STEP, STEP))


def _train(samples: list[bytes], size: int, **segments: int) -> bytes:
    try:
        return zstandard.train_dictionary(size, samples, **segments).as_bytes()
    except zstandard.ZstdError:  # too few samples for the trainer; they serve as they are
        return b"".join(samples)[-size:] or b" " * 8


@dataclass
class ToxicityModel:
    """Trained dictionaries, the weight of each pair of compressed lengths, and the decision weight."""

    toxic: bytes
    ordinary: bytes
    weights: np.ndarray
    decision: float

    def measure(self) -> _Measure:
        return _Measure(self)


class _Measure(dict):
    """Window -> weight of its pair of compressed lengths."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        # A plain format without checksums or names, and matches from four bytes on.
        settings = zstandard.ZstdCompressionParameters(
            format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=0, write_checksum=0, write_dict_id=0, window_log=17,
            hash_log=14, chain_log=14, search_log=3, min_match=GRAM, target_length=16, strategy=zstandard.STRATEGY_LAZY2,
        )
        self.compress, self.weights = [], model.weights
        for content in (model.ordinary, model.toxic):
            dictionary = zstandard.ZstdCompressionDict(content)
            dictionary.precompute_compress(compression_params=settings)
            self.compress.append(zstandard.ZstdCompressor(compression_params=settings, dict_data=dictionary).compress)

    def lengths(self, window: bytes) -> int:
        """The pair of compressed lengths as one number.  Three copies make room for short words."""
        text = (b" " + window) * 3 + b" "
        ordinary, toxic = (min(LENGTHS - 1, len(compress(text))) for compress in self.compress)
        return ordinary * LENGTHS + toxic

    def __missing__(self, window: bytes) -> float:
        if len(self) >= MAX_WINDOWS:
            self.clear()
        weight = self[window] = float(self.weights[self.lengths(window)])
        return weight

    def text(self, text: bytes) -> float:
        return max(map(self.__getitem__, windows(text)), default=0.0)


def _typical(toxic: list[bytes], ordinary: list[bytes]) -> list[bytes]:
    """Of each toxic text, the stretches of words whose letter groups are much rarer in ordinary texts."""

    def groups(texts: list[bytes]) -> Counter:
        words, found = Counter(), Counter()
        for text in texts:
            words.update(set(windows(text)))
        for word, n in words.items():
            word = b" " + word + b" "
            for group in {word[i : i + GRAM] for i in range(len(word) - GRAM + 1)}:
                found[group] += n
        return found

    often, seldom = groups(toxic), groups(ordinary)
    ratio = 20 * len(toxic) / max(1, len(ordinary))
    telling = {g for g, n in often.items() if n >= 3 and n > ratio * (seldom[g] + 1)}
    samples = []
    for text in toxic:
        parts = []
        for word in text.lower().split():
            word = b" " + word + b" "
            at = [i for i in range(len(word) - GRAM + 1) if word[i : i + GRAM] in telling]
            if at:
                parts.append(word[at[0] : at[-1] + GRAM])
        samples.append(b"".join(parts))
    return [s for s in samples if len(s) > 2 * GRAM]


def fit(toxic: list[bytes], ordinary: list[bytes], totals: tuple[int, int] | None = None) -> ToxicityModel:
    """Train both dictionaries and calibrate the weights of length pairs and the decision.

    ``totals`` are the numbers of toxic and ordinary texts that the two samples stand for.
    """
    plain = [b" " + b" ".join(text.lower().split()) + b" " for text in ordinary]
    # Short segments, as the typical stretches are words; room for terms that few texts use.
    typical = _train(_typical(toxic, ordinary), 4096, k=16, d=6)
    model = ToxicityModel(typical, _train(plain, 16_384), np.zeros(LENGTHS**2), math.inf)
    if not toxic or not ordinary:
        return model
    measure, seen = model.measure(), []
    pairs: dict[bytes, int] = {}
    for text in toxic + ordinary:
        found = set(windows(text))
        for window in found:
            if window not in pairs:
                pairs[window] = measure.lengths(window)
        seen.append(np.fromiter({pairs[w] for w in found}, np.int64))
    counts = [np.bincount(np.concatenate(part), minlength=LENGTHS**2) for part in (seen[: len(toxic)], seen[len(toxic) :])]
    ratio = np.log((counts[0] + 0.5) / (len(toxic) + 1)) - np.log((counts[1] + 0.5) / (len(ordinary) + 1))
    model.weights = np.where(counts[0] >= 3, ratio, 0)
    scores = np.array([model.weights[s].max(initial=0) for s in seen])
    is_toxic = np.arange(len(scores)) < len(toxic)
    # The decision with the best F1 on all that the samples stand for, halfway to the next lower score.
    levels = np.unique(scores)[::-1]
    n_toxic, n_ordinary = totals or (len(toxic), len(ordinary))
    hits = np.array([(scores[is_toxic] >= x).mean() for x in levels]) * n_toxic
    alarms = np.array([(scores[~is_toxic] >= x).mean() for x in levels]) * n_ordinary
    f1 = 2 * hits / (hits + alarms + n_toxic)
    best = int(np.argmax(f1))
    model.decision = float((levels[best] + levels[min(best + 1, len(levels) - 1)]) / 2)
    return model


def fit_labelled(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a model on a bounded sample of ``docs(doc_id, text)`` with ``labels(doc_id, toxic)``.

    The sample is drawn by a hash of the id; the decision counts all labels.  Labels that are null are
    ignored.  Without toxic or without ordinary texts the model calls nothing toxic.
    """
    labels = labels.where("doc_id is not null").select("doc_id", "toxic", F.xxhash64("doc_id").alias("turn"))
    picked = [
        labels.where(F.col("toxic") == kind).orderBy("turn", "doc_id").limit(most)
        for kind, most in ((1, TOXIC_TEXTS), (0, ORDINARY_TEXTS))
    ]
    sample = F.broadcast(picked[0].union(picked[1]))  # ids and labels, bounded above
    docs = docs.select("doc_id", F.col("text").cast("binary")).where("text is not null").join(sample, "doc_id")
    sizes = docs.select("toxic", "turn", F.octet_length("text").alias("size")).toPandas().sort_values("turn")
    last = [-(2**63)] * 2
    for kind, own in sizes.groupby("toxic"):
        fits = own["turn"][own["size"].cumsum() <= SAMPLE_BYTES]
        last[int(kind)] = int(fits.max() if len(fits) else own["turn"].min())
    rows = docs.where(F.col("turn") <= F.when(F.col("toxic") == 1, last[1]).otherwise(last[0])).orderBy("doc_id").toArrow()
    texts, toxic = rows["text"].to_pylist(), rows["toxic"].to_pylist()
    totals = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    return fit(
        [t for t, y in zip(texts, toxic) if y == 1], [t for t, y in zip(texts, toxic) if y == 0], (totals.get(1, 0), totals.get(0, 0))
    )


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score of whole texts from 0 to 1; at ``DECISION`` or more a text counts as toxic.

    A null or empty text scores as one without any telling window.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        measure, offset = model.measure(), math.log(DECISION / (1 - DECISION)) - model.decision
        for batch in batches:
            yield pd.Series([1 / (1 + math.exp(min(700, -offset - measure.text(text or b"")))) for text in batch])

    return score(text.cast("binary"))
