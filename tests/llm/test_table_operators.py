"""Sharding, URL and embedding operators on made-up rows, odd ones included."""

import collections
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from trunkline.llm import ann_tree, embedding_dedup, sharding, top_products, url_reputation
from trunkline.llm.components import connected_components

VECTORS = "vec_id bigint, embedding array<float>, label int, copies string"


def _vectors(seed=0, n=600, d=12):
    rng = np.random.default_rng(seed)
    centers = rng.normal(size=(40, d))
    x = centers[rng.integers(0, 40, n)] + rng.normal(size=(n, d)) * rng.choice([0.05, 0.3, 1.5], (n, 1))
    x[50:80] = x[50]  # equal vectors
    x[80] = 3 * x[50]
    odd = [None, [], [0.0] * d, [float("nan")] * d, [float("inf")] + [1.0] * (d - 1), [None] + [1.0] * (d - 1), [1.0] * (d + 1), [1e-30] * d, [1e30] * d]
    rows = [row.astype(np.float32).tolist() for row in x] + odd
    return [(3 * i + 1, row, None, "clash") for i, row in enumerate(rows)]


def _usable(rows, d=12):
    fit = [(i, v) for i, v, *_ in rows if v and len(v) == d and None not in v and np.isfinite(v).all() and any(v)]
    return np.array([i for i, _ in fit]), np.array([np.array(v, np.float32) for _, v in fit], np.float64)


def test_near_vectors_equal_brute_force(spark):
    rows = _vectors()
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in embedding_dedup.link_near_vectors(spark.createDataFrame(rows, VECTORS), 0.9, tile_rows=100).collect()}
    ids, x = _usable(rows)
    unit = x / np.abs(x).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.9) & ~np.eye(len(ids), dtype=bool)
    label = np.arange(len(ids))
    for _ in ids:
        new = np.array([min(label[i], label[near[i]].min(initial=len(ids))) for i in range(len(ids))])
        if (new == label).all():
            break
        label = new
    want = {i: (0, i) for i, *_ in rows} | {int(i): (int(n), int(ids[c])) for i, n, c in zip(ids, near.sum(axis=1), label)}
    assert got == want and max(n for n, _ in want.values()) >= 30


def test_neighbours_are_found_and_exact(spark):
    rows = _vectors(1, 3000)
    table = spark.createDataFrame(rows, VECTORS)
    got = collections.defaultdict(list)
    for r in ann_tree.nearest_neighbours(table, table.where("vec_id % 50 = 0"), k=10).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["score"], r["vec_id"]))
    ids, x = _usable(rows)
    hits = total = 0
    for q in ids[ids % 50 == 0]:
        away = np.sqrt(((x - x[ids == q]) ** 2).sum(axis=1))
        best = [(away[i], ids[i]) for i in np.lexsort((ids, away)) if ids[i] != q][:10]
        assert got[q] == sorted(got[q]) and all(s == pytest.approx(away[ids == v][0]) for s, v in got[q])
        hits += len({v for _, v in best} & {v for _, v in got[q]})
        total += 10
    assert len(got) == (ids % 50 == 0).sum() and hits >= 0.9 * total


def test_a_tile_of_near_copies_needs_little_memory():
    rng = np.random.default_rng(4)
    x = 1 + 0.02 * rng.normal(size=(4000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    tracemalloc.start()
    pairs = sum(len(i) for i, _ in embedding_dedup.close_pairs(x, x, np.eye(64), 0.9))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert pairs == len(x) ** 2 and peak < 200 << 20


def test_double_vectors_and_repeated_rows(spark):
    rows = [(i % 40, [1.0, float(i % 40)]) for i in range(80)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = ann_tree.nearest_neighbours(table, table.where("vec_id = 5"), k=4).orderBy("rank").collect()
    assert [r["vec_id"] for r in got] == [4, 6, 3, 7]
    linked = embedding_dedup.link_near_vectors(table, 0.999).where("vec_id = 39").collect()
    assert len(linked) == 2 and {r["component_id"] for r in linked} != {39}


def test_few_vectors_find_all_others(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0], None, ""), (2, [1.0, 0.0], None, ""), (3, [0.0, 2.0], None, "")], VECTORS)
    got = [(r["query_id"], r["rank"], r["vec_id"]) for r in ann_tree.nearest_neighbours(table, table, k=10).orderBy("query_id", "rank").collect()]
    assert got == [(1, 1, 2), (1, 2, 3), (2, 1, 1), (2, 2, 3), (3, 1, 1), (3, 2, 2)]


def test_small_leaves_do_not_shorten_results(spark, monkeypatch):
    none = np.zeros(0, np.int64)
    tree = ann_tree.Tree(np.array([[5.0], [1.0], [2.0], [9.0]]), [np.array([1, 2, 3]), none, none, none], np.array([-1, 0, 1, 2]), visits=1)
    monkeypatch.setattr(ann_tree, "fit_tree", lambda *_, **__: tree)
    table = spark.createDataFrame([(i, [x], None, "") for i, x in enumerate([1.0, 2.0, 2.1] + [9.0] * 20)], VECTORS)
    got = ann_tree.nearest_neighbours(table, table.where("vec_id = 0"), k=10).orderBy("rank").collect()
    assert [r["vec_id"] for r in got] == list(range(1, 11))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 160)] + [(159, 7), (200, 200), (300, 299), (None, 3)]
    got = dict(connected_components(spark.createDataFrame(links, "x bigint, y bigint")).collect())
    assert got == {i: 0 for i in [*range(41), *range(100, 160)]} | {299: 299, 300: 299}


def test_shards_are_exact_and_reruns_agree(spark, scratch):
    spark.range(0, 1003, 1, 7).select(F.col("id").alias("x"), F.lit("clash").alias("shard"), F.lit(None).cast("int").alias("n")).write.parquet(f"{scratch}/t")
    table = spark.read.parquet(f"{scratch}/t")
    got = sharding.shuffle_into_shards(table, 8, seed=3).collect()
    slots = collections.defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
    assert sorted(r["x"] for r in got) == list(range(1003)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} == {125, 126}
    assert sorted(got) == sorted(sharding.shuffle_into_shards(table, 8, seed=3).collect())
    assert sorted(got) != sorted(sharding.shuffle_into_shards(table, 8, seed=4).collect())


def test_every_place_is_equally_likely():
    places = np.array([sharding.communication_matrix([3, 1, 4], 2, seed)[1, 0] for seed in range(2000)])
    assert 0.45 < places.mean() < 0.55


PAGES = [
    (1, "HTTP://WWW.Example.com/en/x?q"), (2, "http://example.com/en/"), (3, "http://a.example.com/EN/"), (4, "http://b.net/es/1#f"),
    (5, "http://b.net/de/1"), (6, None), (7, "no scheme"), (8, "x://?a"), (9, "http://notexample.com/en/"), (10, "http://bad.org/x"), (10, "http://bad.org/x"),
    (11, "http://good.org"),
]


def test_rules_and_reputation(spark):
    pages = spark.createDataFrame([(*p, "clash") for p in PAGES], "page_id bigint, url string, host string")
    outcomes = spark.createDataFrame([("http://bad.org/1", 1)] * 60 + [("http://good.org/1", 0)] * 60 + [(None, 1), ("http://b.net/", None)], "url string, bad int")
    rules = {"allow": ["com/", "www.example.com/en/"], "block": ["example.com/en/", "net/es/"]}
    got = {r["page_id"]: tuple(r)[1:5] for r in url_reputation.filter_urls(pages, outcomes, **rules).collect()}
    assert got[1] == ("www.example.com", "/en/x", "www.example.com/en/", "allow")
    assert got[2] == ("example.com", "/en/", "example.com/en/", "block") and got[3] == ("a.example.com", "/EN/", "com/", "allow")
    assert got[4] == ("b.net", "/es/1", "net/es/", "block") and got[5][2:] == (None, "allow")
    assert got[6] == got[7] == got[8] == ("", "", None, "allow") and got[9][2] == "com/"
    assert got[10] == ("bad.org", "/x", None, "block") and got[11] == ("good.org", "", None, "allow")


def test_few_outcomes_are_shrunk_to_the_domain(spark):
    hosts = [(f"h{i}.a.com", 20, 18 if i % 2 else 19) for i in range(9)] + [(f"h{i}.b.com", 20, 1) for i in range(9)] + [("new.a.com", 1, 0), ("new.b.com", 0, 0)]
    got = {r["host"]: r["bad_rate"] for r in url_reputation.host_reputation(spark.createDataFrame(hosts, "host string, n int, bad int")).collect()}
    assert got["new.a.com"] > 0.5 > got["new.b.com"] and got["h1.a.com"] > 0.8


def test_sites_under_a_long_suffix_have_their_own_record(spark):
    pages = spark.createDataFrame([(1, "http://new.bad.co.uk/"), (2, "http://new.good.co.uk/")], "page_id int, url string")
    labelled = [(f"http://h{i}.{site}.co.uk/{n}", bad) for site, bad in (("bad", 1), ("good", 0)) for i in range(9) for n in range(20)]
    outcomes = spark.createDataFrame(labelled, "url string, bad int")
    judged = url_reputation.filter_urls(pages, outcomes, [], [], long_suffixes=url_reputation.LONG_SUFFIXES)
    rate = {r["page_id"]: r["bad_rate"] for r in judged.collect()}
    assert rate[1] > 0.7 and rate[2] < 0.3


def test_empty_tables(spark):
    vectors = spark.createDataFrame([], VECTORS)
    pages, outcomes = spark.createDataFrame([], "page_id bigint, url string"), spark.createDataFrame([], "url string, bad int")
    for empty in (
        embedding_dedup.link_near_vectors(vectors), ann_tree.nearest_neighbours(vectors, vectors), top_products.top_products(vectors.withColumnRenamed("embedding", "weights"), vectors.withColumnRenamed("embedding", "weights")),
        sharding.shuffle_into_shards(pages, 4), url_reputation.filter_urls(pages, outcomes, ["com/"], []),
    ):
        assert empty.collect() == []


def _weights(seed=2, n=3000, d=9):
    rng = np.random.default_rng(seed)
    x = rng.integers(-40, 40, (n, d)) * (rng.random((n, d)) < 0.4)
    x[100:400] = x[100]  # more equal rows than any query returns
    rows = [(7 * i, row.tolist()) for i, row in enumerate(x)]
    odd = [None, [], [None] + [1] * (d - 1), [1 << 30] * d, [3], [0] * (d + 2)]
    return rows + rows[:30] + [(7 * (n + i), w) for i, w in enumerate(odd)] + [(None, [1] * d)]


@pytest.mark.parametrize("shard_rows", [500, top_products.SHARD_ROWS])
def test_highest_products_equal_brute_force(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(top_products, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(top_products, "PART_QUERIES", 60)
    made = _weights()
    table = spark.createDataFrame([(*r, "clash") for r in made], "vec_id bigint, weights array<bigint>, score string")
    got = collections.defaultdict(list)
    for r in top_products.top_products(table, table.where("vec_id % 20 = 0"), k=10).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["rank"], r["vec_id"], r["score"]))
    fit = {i: w + [0] * (11 - len(w)) for i, w in made if i is not None and w is not None and None not in w and max(w, default=0) < 1 << 30}
    ids, x = np.array(list(fit)), np.array(list(fit.values()))
    want = {}
    for q in ids[ids % 20 == 0]:
        score = x @ np.array(fit[q])
        best = [i for i in np.lexsort((ids, -score)) if ids[i] != q][:10]
        want[int(q)] = [(rank, int(ids[i]), int(score[i])) for rank, i in enumerate(best, 1)]
    assert got == want


def test_blocks_below_the_kth_score_are_skipped():
    x = np.repeat(np.eye(8, dtype=np.int64) * 100, 64, axis=0)
    best = top_products.search_blocks(np.eye(8, dtype=np.int64), np.arange(8) - 8, x, np.arange(512), 3)
    assert best.ids.tolist() == [64 * i + j for i in range(8) for j in range(3)] and (best.scores == 100).all()


def test_products_beyond_floating_point_are_exact():
    x = np.array([[2**28, 1], [2**28, 0]])
    best = top_products.search_blocks(np.array([[2**28, 1]]), np.array([9]), x, np.array([5, 4]), 2)
    assert best.ids.tolist() == [5, 4] and best.scores.tolist() == [2**56 + 1, 2**56]
