"""Text operators against brute-force versions on made-up documents, odd rows included."""

import collections
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.texts import SCHEMA, documents
from trunkline.llm import jaccard_join, mixing, packing, substring_dedup, token_store, tokenization, toxicity
from trunkline.llm.fm_index import WordIndex
from trunkline.session import state_root

TOKENIZER = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def rows():
    return documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id")


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def _groups(sets: dict, linked) -> dict:
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    ids = sorted(sets)
    for n, i in enumerate(ids):
        for j in ids[:n]:
            if linked(sets[i], sets[j]):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {i: find(i) for i in sets}


@pytest.mark.parametrize("seed", [1, 2])
def test_similar_documents_equal_brute_force(spark, seed):
    sets = {}
    made = documents(seed)
    for i, text, *_ in made:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    want = _groups(sets, lambda a, b: a and b and 100 * len(a & b) >= 80 * len(a | b))
    got = {r["doc_id"]: r for r in jaccard_join.similar_documents(spark.createDataFrame(made, SCHEMA)).collect()}
    assert {i: r["component_id"] for i, r in got.items()} == want and len(set(want.values())) < len(want) - 15
    assert all(r["n_shingles"] == len(sets[i]) for i, r in got.items())


def test_regions_in_parts_lose_no_link(spark, monkeypatch):
    made = spark.createDataFrame(documents(3), SCHEMA)
    whole = sorted(jaccard_join.similar_documents(made).collect())
    monkeypatch.setattr(jaccard_join, "REGION_DOCS", 2)
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 500)
    assert sorted(jaccard_join.similar_documents(made).collect()) == whole


def test_rows_without_id_link_others(spark):
    words = [f"w{i}" for i in range(60)]
    texts = [(7, words), (None, words[3:]), (9, words[6:]), (None, ["alone"] * 9), (None, None)]
    made = spark.createDataFrame([(i, w and " ".join(w)) for i, w in texts], "doc_id bigint, text string")
    got = [(r["doc_id"], r["component_id"]) for r in jaccard_join.similar_documents(made).collect()]
    assert sorted(got, key=str) == sorted([(7, 7), (9, 7), (None, 7), (None, None), (None, None)], key=str)


def test_link_at_exactly_the_threshold():
    base = np.arange(100, 109, dtype=np.uint64)
    just = np.append(base[:8], np.uint64(7))  # 8 of 10 shared
    below = np.append(base[:7], np.array([7, 8], np.uint64))  # 7 of 11
    assert jaccard_join.link_sets([base, np.sort(just)], 80).tolist() == [0, 0]
    assert jaccard_join.link_sets([base, np.sort(below)], 80).tolist() == [0, 1]


def test_repeated_and_null_ids_of_documents(spark):
    text = "a b c d e f g h"
    odd = spark.createDataFrame([(5, text), (5, "other words here to be sure"), (None, text), (9, text)], "doc_id bigint, text string")
    got = sorted((r["doc_id"] or -1, r["n_shingles"], r["component_id"]) for r in jaccard_join.similar_documents(odd).collect())
    assert got == [(-1, 4, 5), (5, 2, 5), (5, 4, 5), (9, 4, 5)]


def _without_repeats(rows, length):
    seen, want = set(), {}
    for i, text, *_ in rows:
        words = (text or "").encode().split()
        covered = [False] * len(words)
        for k in range(len(words) - length + 1):
            window = tuple(words[k : k + length])
            if window in seen:
                covered[k : k + length] = [True] * length
            seen.add(window)
        want[i] = (len(words), sum(covered), b" ".join(w for w, c in zip(words, covered) if not c).decode())
    return want


@pytest.mark.parametrize("length", [20, 7])
def test_repeated_passages_equal_brute_force(docs, rows, length):
    got = substring_dedup.drop_repeated_passages(docs, length, keep_layout=False)
    assert got.columns == [*docs.columns, "n_words", "n_removed"]
    want = _without_repeats(rows, length)
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in got.collect()} == want
    assert sum(w[1] > 0 for w in want.values()) > 15


def test_crowded_passages_are_split_over_shards(docs, rows, monkeypatch):
    monkeypatch.setattr(substring_dedup, "SHARD_WORDS", 100)
    got = substring_dedup.drop_repeated_passages(docs, 20, keep_layout=False)
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in got.collect()} == _without_repeats(rows, 20)


def test_texts_that_lose_nothing_keep_their_layout(docs, rows):
    texts = {i: text for i, text, *_ in rows}
    kept = substring_dedup.drop_repeated_passages(docs).where("n_removed = 0").collect()
    assert kept and all(r["text"] == texts[r["doc_id"]] for r in kept)


def test_equal_rows_are_one_document(spark):
    text = " ".join(map(str, range(30)))
    twice = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id bigint, text string")
    got = sorted((r["doc_id"], r["n_removed"]) for r in substring_dedup.drop_repeated_passages(twice).collect())
    assert got == [(1, 0), (1, 0), (2, 30)]


def test_index_finds_the_earliest_place():
    rng = np.random.default_rng(0)
    lengths = rng.integers(5, 40, 50)
    words = rng.integers(0, 3, lengths.sum()).astype(np.uint64)
    index, text, starts, at = WordIndex(words, lengths), [], [], 0
    for n in lengths:
        starts += range(len(text), len(text) + n - 4)
        text += [*words[at : at + n].tolist(), None]
        at += n
    first = {}
    for s in starts:
        first.setdefault(tuple(text[s : s + 5]), s)
    assert index.earliest(np.array(starts), 5).tolist() == [first[tuple(text[s : s + 5])] for s in starts]


def test_packed_pieces_restore_every_document(docs, rows, encode):
    pieces = packing.pack_documents(docs, TOKENIZER, end_id=2, capacity=256).collect()
    back, sequences = collections.defaultdict(dict), collections.defaultdict(list)
    for p in pieces:
        back[p["doc_id"]][p["start"]] = np.frombuffer(p["ids"], "<u4").tolist()
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    for i, text, *_ in rows:
        assert sum((ids for _, ids in sorted(back[i].items())), []) == [*encode(text), 2]
    for parts in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)]).tolist()]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and (ends[-1] == 256 or ends[-1].bit_count() == 1 and ends[-1] < 256)


def test_token_files_round_trip(spark, docs, rows, encode):
    folder = token_store.new_token_folder(spark, state_root(spark))
    files = token_store.write_token_files(docs, folder, TOKENIZER, end_id=1, file_tokens=5000)
    assert files.count() > 1
    start = 0
    for r in token_store.read_token_files(files, folder).orderBy("doc_id").collect():
        want = np.array([*encode(rows[r["doc_id"]][1]), 1], "<u4")
        assert (r["start"], r["n_tokens"], zlib.crc32(r["ids"])) == (start, len(want), zlib.crc32(want.tobytes()))
        start += len(want)


class CountingTokenizer:
    """The library's tokenizer, with a list of all it was given to encode."""

    def __init__(self, path):
        self.inner, self.given = Tokenizer.from_file(path), []
        self.model = self

    from_file = classmethod(lambda cls, path: cls(path))

    def __getattr__(self, name):
        return getattr(self.inner, name)

    def encode(self, text, **options):
        self.given += text.split()
        return self.inner.encode(text, **options)

    def tokenize(self, word):
        self.given.append(word)
        return self.inner.model.tokenize(word)


@pytest.fixture()
def counting(monkeypatch):
    monkeypatch.setattr(tokenization, "Tokenizer", CountingTokenizer)
    return tokenization.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def test_punctuation_after_a_word_does_not_make_it_new(counting):
    counting.encode("Harbour harbour, harbour. (harbour) überhaupt überhaupt! überhaupt...".encode())
    given = " ".join(counting.tokenizer.given)
    assert given.count("harbour") == 2 and given.count("überhaupt") == 1  # "(harbour" counts as another word


def test_words_in_use_outlast_a_full_memory(counting, monkeypatch, encode):
    monkeypatch.setattr(tokenization, "MAX_WORDS", 20)
    for i in range(50):
        text = f"harbour w{i}a w{i}b"
        assert np.frombuffer(counting.encode(text.encode()), "<u4").tolist() == encode(text)
        assert len(counting) + len(counting.older) <= 20
    assert counting.tokenizer.given.count("harbour") == 1


def test_words_have_the_ids_of_the_whole_text(counting, encode):
    for text in (
        "It's, dogs' 'tis rock'n'roll' don't. we'll!' x's's. ''s 's' they'Re,",
        "3rd, (2019), 1,000.5% a1. 1a? e.g., U.S.A. x<y a|b> <b>bold</b>. --- ... #tag @me,",
        "Überhaupt, café. cafe\u0301. e\u0301, \u0301, İstanbul. ΣΑΣ, ß! 漢字, 漢字。 ½. ²) ǅ;",
        "no\u00a0break, \u3000wide. \u0085next; a\u200bb, \x01, a\x01. tab\tend\x0b.\x0c!\x1c? 🙂, 🙂🙂.",
        "<|endoftext|> Harbour, <|x|>.",
    ):
        assert np.frombuffer(counting.encode(text.encode()), "<u4").tolist() == encode(text), text


def test_a_run_of_codes_equals_its_single_codes():
    values = np.random.default_rng(4).integers(0, 2**32, 9000) >> np.random.default_rng(5).integers(0, 32, 9000)
    values[6000:7000] &= 0xFF
    codes = token_store.Codes.encode(values)
    for first, last in ((0, 9000), (0, 0), (9000, 9000), (8999, 9000), (4097, 5003), (5999, 7001), (6008, 6100)):
        assert codes.run(first, last).tolist() == values[first:last].tolist()


def test_any_code_is_read_directly():
    values = np.random.default_rng(1).integers(0, 2**32, 5000) >> np.random.default_rng(2).integers(0, 32, 5000)
    codes = token_store.Codes.encode(values)
    at = np.random.default_rng(3).permutation(5000)[:700]
    assert codes.get(at).tolist() == values[at].tolist()
    assert [int(codes.get(np.array([i]))[0]) for i in (0, 4999, 512)] == values[[0, 4999, 512]].tolist()


def test_mix_meets_its_targets(spark, docs, rows):
    sized = docs.withColumn("size", F.when(F.col("text") != "", F.length("text")).cast("bigint"))
    weights = spark.createDataFrame([("a", 5.0), ("b", 1.0), (None, 1.0), ("é", 0.0)], "source string, weight double")
    mixed = mixing.mix_sources(sized, weights, share=1.2, max_epochs=2, seed=4)
    got = mixed.collect()
    assert len(got) == len(rows) and sorted(got, key=str) == sorted(mixing.mix_sources(sized, weights, 1.2, 2, 4).collect(), key=str)
    taken, target, size = collections.Counter(), {}, {}
    for r in got:
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]], size[r["source"]] = r["target"], r["source_size"]
    assert all(abs(taken[s] - target[s]) <= 1 for s in target) and target["é"] == 0
    total = sum(size.values())
    capped = {s for s in target if target[s] == 2 * size[s]}
    rest = 1.2 * total - sum(target[s] for s in capped)
    open_weight = sum(w for s, w in (("a", 5), ("b", 1), (None, 1)) if s not in capped)
    for source, weight in (("a", 5), ("b", 1), (None, 1)):
        if source not in capped and open_weight:
            assert target[source] == pytest.approx(rest * weight / open_weight)


def test_mixed_texts_hold_the_words_taken(spark):
    made = [(i, " \n" + "w\t" * n, "s") for i, n in enumerate((3, 10, 0, 7))]
    sized = spark.createDataFrame(made, "doc_id bigint, text string, source string").withColumn("size", F.regexp_count("text", F.lit("w")))
    weights = spark.createDataFrame([("s", 1)], "source string, weight int")
    mixed = mixing.mix_sources(sized, weights, share=1.5, max_epochs=2)
    taken = {r["doc_id"]: r["taken"] for r in mixed.collect()}
    words = collections.Counter()
    for r in mixing.repeat_texts(mixed).collect():
        words[r["doc_id"]] += len(r["text"].split())
    assert dict(words) == taken and sum(taken.values()) == 30


def test_toxicity_on_held_out_texts(spark):
    import random

    rng = random.Random(5)
    plain = ["".join(rng.choice(("ka", "lo", "mi", "nu", "re", "st")) for _ in range(rng.randint(1, 4))) for _ in range(400)]
    # Made-up words stand for abuse.
    abuse = ["vorgutz", "blexnarf", "quombat", "zyffel"]

    def text(toxic):
        words = [rng.choice(plain) for _ in range(rng.randint(10, 120))]
        for _ in range(rng.randint(1, 3) if toxic else 0):
            words[rng.randrange(len(words))] = rng.choice(abuse)
        return " ".join(words)

    labelled = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(1200)]
    df = spark.createDataFrame(labelled, "doc_id bigint, text string, toxic int")
    model = toxicity.fit_labelled(df.where("doc_id < 900"), df.select("doc_id", "toxic"))
    scored = df.where("doc_id >= 900").select("toxic", toxicity.toxicity(F.col("text"), model).alias("s")).collect()
    called = [(r["toxic"], r["s"] >= toxicity.DECISION) for r in scored]
    assert sum(t and c for t, c in called) >= 0.9 * sum(t for t, _ in called)
    assert sum(c and not t for t, c in called) <= 0.02 * len(called)
    odd = spark.createDataFrame([(None,), ("",), ("w" * 9000,)], "text string").select(toxicity.toxicity(F.col("text"), model).alias("s"))
    assert all(0 <= r["s"] < toxicity.DECISION for r in odd.collect())


def test_rare_toxic_terms_are_learned():
    import random

    rng = random.Random(7)
    made_up = lambda: "".join(rng.choice("bcdfgklmnprstvz") + rng.choice("aeiou") for _ in range(4))
    plain = [made_up() for _ in range(300)]
    # Made-up words stand for abuse; each is in about one of fifty toxic texts.  All texts have names of their own.
    abuse = [made_up() for _ in range(50)]

    def text(*words):
        return " ".join([*rng.choices(plain, k=60), made_up(), made_up(), *words]).encode()

    model = toxicity.fit([text(rng.choice(abuse)) for _ in range(400)], [text() for _ in range(3200)])
    measure = model.measure()
    assert sum(measure.text(text(word)) >= model.decision for word in abuse) >= 15
    assert sum(measure.text(text()) >= model.decision for _ in range(200)) <= 5


def test_decision_weighs_the_sample_by_all_labels(spark, monkeypatch):
    # Made-up words stand for abuse; ordinary texts use the second one now and then.
    toxic = [b"ka lo mi vorgutz"] * 50 + [b"ka lo mi blexnarf"] * 50
    ordinary = [b"ka lo mi nu re st"] * 198 + [b"ka lo mi blexnarf"] * 2
    even, rare = toxicity.fit(toxic, ordinary), toxicity.fit(toxic, ordinary, (100, 40_000))
    called = [[m.measure().text(t) >= m.decision for t in (toxic[0], toxic[-1])] for m in (even, rare)]
    assert called == [[True, True], [True, False]]

    monkeypatch.setattr(toxicity, "ORDINARY_TEXTS", 5)
    monkeypatch.setattr(toxicity, "fit", lambda *sample: sample)
    labelled = spark.createDataFrame([(i, "ka lo", int(i < 10)) for i in range(100)], "doc_id bigint, text string, toxic int")
    toxic, ordinary, totals = toxicity.fit_labelled(labelled, labelled.select("doc_id", "toxic"))
    assert (len(toxic), len(ordinary), totals) == (10, 5, (10, 90))


def test_toxicity_learns_from_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "fit", lambda *sample: sample)
    texts = ["ka lo " * 30_000 + "end", "mi nu " * 30_000 + "end"]
    labelled = spark.createDataFrame([(i, text, i) for i, text in enumerate(texts)], "doc_id bigint, text string, toxic int")
    toxic, ordinary, _ = toxicity.fit_labelled(labelled, labelled.select("doc_id", "toxic"))
    assert [*ordinary, *toxic] == [text.encode() for text in texts]


def test_no_labels_call_nothing_toxic(spark, docs):
    labels = spark.createDataFrame([(None, 1), (3, None)], "doc_id bigint, toxic int")
    model = toxicity.fit_labelled(docs, labels)
    assert docs.where(toxicity.toxicity(F.col("text"), model) >= toxicity.DECISION).count() == 0


def test_empty_tables(spark, nothing):
    weights = spark.createDataFrame([], "source string, weight double")
    folder = token_store.new_token_folder(spark, state_root(spark))
    files = token_store.write_token_files(nothing, folder, TOKENIZER, end_id=1)
    for empty in (
        jaccard_join.similar_documents(nothing),
        substring_dedup.drop_repeated_passages(nothing),
        packing.pack_documents(nothing, TOKENIZER, end_id=2),
        token_store.read_token_files(files, folder),
        mixing.mix_sources(nothing.withColumn("size", F.lit(1)), weights, 1.5, 2),
    ):
        assert empty.collect() == []


def test_one_document_of_each_similar_group_stays(spark, scratch):
    same, other = "a b c d e f g h", "i j k l m n o p"
    made = [(5, same), (5, same), (5, other), (7, other), (None, same), (None, "q r s t u v w"), (None, "x y z x z y"), (9, None)]
    spark.createDataFrame(made, "doc_id bigint, text string").write.parquet(f"{scratch}/docs")
    got = corpus_pipeline.drop_near_duplicates(spark, spark.read.parquet(f"{scratch}/docs"), "").collect()
    want = [(5, same), (5, other), (None, "q r s t u v w"), (None, "x y z x z y"), (9, None)]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
