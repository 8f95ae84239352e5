"""Tokenizer alignment against a brute-force version that encodes whole texts and tries all pairs."""

import collections
import hashlib
import os
from bisect import bisect

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.texts import SCHEMA, documents
from trunkline.llm import token_alignment

A, B = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Made-up texts with white space, characters and marks that tokenizers may treat in their own way.
ODD = [" lead", "trail ", "two  spaces   three", "a\n\n b \t c", " x   y", "▁ under ▁▁x", "<s> </s> <0x41> <|endoftext|>", "\x00 \x1c a\x85 b", "日本語 テキスト 🙂👍🏽 é é", "x" * 3000, " ", "   ", "\n", "don't I'll, 12345 (a.b)!"]


def _brute_force(rows):
    byte_level = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], A))
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], B))
    spans, counts = {}, collections.Counter()
    for i, text, *_ in rows:
        plain = b" " + (text or "").encode()
        a = byte_level.encode(" " + (text or ""), add_special_tokens=False)
        a_ids, ends_a, ends_b, at = a.ids, [], [], 0
        for token in a.tokens:  # one character a byte
            ends_a.append(at := at + len(token))
        b, joined = pieces.encode(text or ""), b""
        for t in b:
            joined += bytes([int(pieces.id_to_piece(t)[3:5], 16)]) if pieces.is_byte(t) else pieces.id_to_piece(t).replace("▁", " ").encode()
            ends_b.append(len(joined))
        if not text or joined != plain:
            spans[i] = None
            continue
        links = []
        for x, start_a, end_a in zip(a_ids, [0, *ends_a], ends_a):
            near = range(max(0, bisect(ends_b, start_a) - 1), min(len(b), bisect(ends_b, end_a) + 1))
            links += [(x, b[j]) for j in near if (ends_b[j - 1] if j else 0) < end_a and ends_b[j] > start_a]
        place_a, place_b = ({end: j + 1 for j, end in enumerate(ends)} for ends in (ends_a, ends_b))
        groups, p, q = [], 0, 0
        for cut in sorted(place_a.keys() & place_b.keys()):
            m, n = place_a[cut], place_b[cut]
            groups.append(f"{','.join(map(str, a_ids[p:m]))}|{','.join(map(str, b[q:n]))}")
            p, q = m, n
        spans[i] = (len(a_ids), len(b), groups, links)
        counts.update(links)
    highest = collections.Counter()
    for (_, y), n in counts.items():
        highest[y] = max(highest[y], n)
    want = {}
    for i, found in spans.items():
        if not found:
            want[i] = (0, 0, 0, 0, 0, 0, "")
            continue
        n_a, n_b, groups, links = found
        best = sum(counts[link] == highest[link[1]] for link in links)
        want[i] = (n_a, n_b, len(groups), len(links), best, sum(counts[link] for link in links), hashlib.sha256(";".join(groups).encode()).hexdigest())
    return want


@pytest.fixture(scope="module")
def rows():
    made = documents()
    return made + [(1000 + i, text, None, "clash", 7, None) for i, text in enumerate(ODD)]


@pytest.mark.parametrize("distinct", [50, token_alignment.CHUNK_DISTINCT])
def test_alignment_equals_brute_force(spark, rows, monkeypatch, distinct):
    monkeypatch.setattr(token_alignment, "CHUNK_DISTINCT", distinct)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id")
    got = {r["doc_id"]: tuple(r)[1:] for r in token_alignment.align_documents(docs, A, B).collect()}
    want = _brute_force(rows)
    assert got == want and sum(w[0] > 0 for w in want.values()) > len(ODD)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b"), (2, None)], "doc_id bigint, text string")
    invalid = docs.limit(1).select(F.lit(3).cast("bigint").alias("doc_id"), F.unhex(F.lit("61FF")).cast("string").alias("text"))
    got = sorted(tuple(r)[:3] for r in token_alignment.align_documents(docs.union(invalid).fillna(-1, "doc_id"), A, B).collect())
    assert got == [(-1, 2, 2), (1, 2, 2), (1, 2, 2), (2, 0, 0), (3, 0, 0)]
    assert token_alignment.align_documents(docs.limit(0), A, B).collect() == []
    assert [r["doc_id"] for r in token_alignment.align_documents(docs.where("doc_id is null"), A, B).collect()] == [None]


def test_groups_end_where_both_tokenizers_do():
    starts, ends = np.array([0, 3, 5, 0, 2, 5]), np.array([3, 5, 9, 2, 5, 9])
    order, group = token_alignment.coalesce_intervals(starts, ends)
    assert sorted(zip(group.tolist(), starts[order].tolist())) == [(0, 0), (0, 0), (0, 2), (0, 3), (1, 5), (1, 5)]
    a, b = token_alignment.overlapping(starts[:3], ends[:3], starts[3:], ends[3:])
    assert list(zip(a.tolist(), b.tolist())) == [(0, 0), (0, 1), (1, 1), (2, 2)]
