"""The corpus jobs as they are registered, held against plain versions on made-up tables."""

import collections
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from trunkline.llm import jobs

# Made-up words stand for abuse.
ABUSE = ["vorgutz", "blexnarf", "quombat", "zyffel"]
DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def _writer(seed):
    rng = random.Random(seed)
    plain = ["".join(rng.choice(("ka", "lo", "mi", "nu", "re", "st")) for _ in range(rng.randint(1, 4))) for _ in range(400)]

    def write(n, toxic=False):
        words = rng.choices(plain, k=n)
        for at in rng.sample(range(n), 3 if toxic else 0):
            words[at] = rng.choice(ABUSE)
        return words

    return rng, write


def _save(spark, folder, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def texts():
    rng, write = _writer(3)
    made = {i: " \n".join(write(rng.randint(5, 90), toxic=i % 5 == 0)) for i in range(1000)}
    return made | {1000: None, 1001: "", 1002: " \t", 1003: made[1], 1004: "é\u00a0x y"}


@pytest.fixture(scope="module")
def tables(spark, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    # The weight of "b" asks for far more than its few documents hold.
    sources = {i: "b" if i % 50 == 0 else ("a", "é", "c", "Z", None)[i % 5] for i in texts}
    hosts = ["bad.org", "good.org", "WWW.Example.com", "example.com", "a.example.com", "x.net", "notexample.com", "com"]
    paths = ["/en/", "/es/", "/fr/", "/EN/", "/en", "/"]
    pages = [(i, f"http://{hosts[i % 8]}{paths[i // 8 % 6]}{i}?q=/es/#f") for i in range(960)]
    pages += [(2000, None), (2001, "no scheme"), (2002, "x://?a"), (2003, "http://X.NET#/es/"), (2004, "ftp://good.org")]
    labels = [(i, int(i % 8 != 0), int(i % 5 == 0)) for i in range(1000)]
    _save(
        spark, folder, documents=([(i, t, None, sources[i], len(t or "")) for i, t in texts.items()], DOCUMENTS),
        pages=(pages, "page_id bigint, url string"), labels=(labels, "doc_id bigint, quality int, toxic int"),
    )
    return folder


def test_source_mix_follows_weights_under_its_cap(spark, tables, texts):
    rows = jobs.source_mix(spark, tables).collect()
    assert {r["doc_id"]: r["size"] for r in rows} == {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in texts.items()}
    size, taken, target = collections.Counter(), collections.Counter(), {}
    for r in rows:
        size[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
        assert 0 <= r["taken"] <= 2 * r["size"]
    weight = {"Z": 3, "a": 1, "b": 2, "c": 3, "é": 1, None: 2}
    want, left = {}, 1.5 * size.total()
    while over := [s for s in weight if s not in want and left * weight[s] > 2 * size[s] * sum(w for o, w in weight.items() if o not in want)]:
        want |= {s: 2 * size[s] for s in over}
        left = 1.5 * size.total() - sum(want.values())
    open_weight = sum(w for s, w in weight.items() if s not in want)
    want = {s: want.get(s, left * w / open_weight) for s, w in weight.items()}
    assert "b" in want and want["b"] == 2 * size["b"] and target == pytest.approx(want)
    assert all(r["source_size"] == size[r["source"]] for r in rows) and all(abs(taken[s] - want[s]) <= 1 for s in want)


def test_shards_differ_by_one_row_at_most(spark, tables, texts):
    rows, slots = jobs.shuffled_shards(spark, tables).collect(), collections.defaultdict(list)
    for r in rows:
        text = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(text) + 1, zlib.crc32(text), "rows", None)
        slots[r["shard"]].append(r["slot"])
    assert sorted(r["doc_id"] for r in rows) == sorted(texts) and sorted(slots) == list(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len({len(s) for s in slots.values()}) <= 2


def test_pages_are_judged_by_the_longest_rule(spark, tables):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
    urls, record = dict(spark.read.parquet(f"{tables}/pages.parquet").collect()), collections.defaultdict(set)
    rows = jobs.judged_urls(spark, tables).collect()
    assert len(rows) == len(urls)
    for r in rows:
        _, found, rest = (urls[r["page_id"]] or "").partition("://")
        rest = re.split(r"[?#]", rest)[0] if found else ""
        host, slash, path = rest.partition("/")
        host, path = host.lower(), slash + path
        fit = [rule for rule in rules if f".{host}".endswith("." + rule.split("/")[0]) and path.startswith("/" + rule.partition("/")[2])]
        rule = max(fit, key=len, default=None)
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        if rule:
            assert r["verdict"] == rules[rule]
        record[host].add(r["verdict"])
    # Every document shown on bad.org is labelled poor; those on good.org are only toxic now and then.
    assert record["bad.org"] == {"block"} and record["good.org"] == {"allow"}


def test_held_out_labels_never_reach_a_score(spark, tables, scratch):
    held = lambda i: zlib.crc32(str(i).encode()) % 4 == 2
    documents, labels = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "labels"))
    turned = [(r["doc_id"], r["quality"], 1 - r["toxic"] if held(r["doc_id"]) else r["toxic"]) for r in labels.collect()]
    _save(spark, scratch, labels=(turned, labels.schema))
    documents.withColumns({"source": F.lit("x"), "lang": F.lit("y")}).write.parquet(f"{scratch}/documents.parquet")
    rows = sorted(jobs.scored_toxicity(spark, tables).collect())
    assert rows == sorted(jobs.scored_toxicity(spark, scratch).collect())
    assert all(r["held_out"] == held(r["doc_id"]) and r["predicted"] == (r["score"] >= 0.3) and 0 <= r["score"] <= 1 for r in rows)
    right = [r["predicted"] == (r["doc_id"] % 5 == 0) for r in rows if r["held_out"] and r["doc_id"] < 1000]
    assert np.mean(right) > 0.95


def test_pipeline_from_documents_to_sequences(spark, scratch):
    rng, write = _writer(8)
    made = {i: write(rng.randint(60, 90), toxic=i % 5 == 0) for i in range(500)}
    passage = write(60)
    copies = {1000 + i: [*made[i][:-1], "edited"] for i in range(1, 5)} | {1010: made[6]}
    sharing = {2000 + i: [*write(39), "before" + "abcdef"[i], *passage, "after" + "abcdef"[i], *write(39)] for i in range(6)}
    rows = [(i, " ".join(words), "en", "one", 0) for i, words in (made | copies | sharing).items()]
    rows += [(3000, None, None, None, None), (3001, "", "en", "one", 0), (None, " ".join(write(70)), "en", "one", 0)]
    labels = [(i, 1, int(i % 5 == 0)) for i in range(400)]
    _save(spark, scratch, documents=(rows, DOCUMENTS), labels=(labels, "doc_id bigint, quality int, toxic int"))

    # Copies of a document have the same length, so any piece that starts where another ends continues it.
    pieces, found = collections.defaultdict(dict), collections.defaultdict(list)
    for p in corpus_pipeline.run(spark, scratch).collect():
        pieces[p["doc_id"], p["doc_tokens"]][p["start"]] = np.frombuffer(p["ids"], "<u4").tolist()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER))
    for (i, n), parts in pieces.items():
        ids = []
        while len(ids) < n:
            ids += parts[len(ids)]
        found[i].append("".join(map(tokenizer.id_to_token, ids[:-1])).replace("</w>", " ").split())

    clean = [i for i in made if i % 5]
    assert sum(i in found for i in made if i % 5 == 0) <= 5 and sum(made[i] not in found[i] for i in clean) <= 5
    assert not copies.keys() & found.keys() and None in found
    # The passage stays where it comes first; the texts around it stay everywhere.
    assert sharing[2000] in found[2000]
    assert all(w[:40] + w[100:] in found[i] for i, w in sharing.items() if i > 2000)
