"""Bucketed snapshots: small loads leave most files alone. Rows are made up for the test."""

import datetime as dt
import os

from trunkline.operators.upsert import merge_latest
from trunkline.sinks.snapshot import SnapshotTable

UPDATE = "id bigint, name string, n int, _applied_at timestamp_ntz, _applied_run bigint"


def _files(version):
    return {bucket: sorted((f.name, f.stat().st_mtime_ns) for f in os.scandir(path.removeprefix("file:"))) for bucket, path in version.files.items()}


def _updates(spark, rows, day=1):
    return spark.createDataFrame([(*r, dt.datetime(2026, 3, day), day) for r in rows], UPDATE)


def test_one_row_rewrites_one_bucket(spark, scratch):
    spark.range(500).selectExpr("id", "'old' AS name", "cast(id AS int) AS n").write.parquet(f"{scratch}/first")
    table = SnapshotTable(spark, f"{scratch}/table", "id", buckets=8)
    table.adopt(f"{scratch}/first")
    assert table.read().count() == 500
    table.upsert(_updates(spark, [(3, "new", None), (900, "added", 1)]), ["name", "n"], "first")
    before, whole = table.current(), table.read().collect()
    assert len(before.files) == 8 and len(whole) == 501
    one = _updates(spark, [(4, "newer", 2)], day=2)
    table.upsert(one, ["name", "n"], "second")
    after = table.current()
    changed = [b for b in range(8) if after.files[b] != before.files[b]]
    assert len(changed) == 1
    assert all(_files(after)[b] == files for b, files in _files(before).items() if b not in changed)
    full = merge_latest(spark.createDataFrame(whole, UPDATE), one, "id", ["name", "n"])
    assert sorted(table.read().select(full.columns).collect()) == sorted(full.collect())


def test_empty_and_older_updates_change_no_row(spark, scratch):
    spark.range(20).selectExpr("id", "'old' AS name", "1 AS n").write.parquet(f"{scratch}/first")
    table = SnapshotTable(spark, f"{scratch}/table", "id", buckets=4)
    table.adopt(f"{scratch}/first")
    table.upsert(_updates(spark, []), ["name", "n"], "nothing")
    assert table.has_note("nothing") and table.read().where("name = 'old'").count() == 20
    table.upsert(_updates(spark, [(5, "late", 1)], day=9), ["name", "n"])
    version = table.upsert(_updates(spark, [(5, "early", 1)], day=2), ["name", "n"])
    assert [r["name"] for r in table.read().where("id = 5").collect()] == ["late"] and version == 3
    # A session that opens the table later keeps its number of buckets.
    assert SnapshotTable(spark, f"{scratch}/table", "id", buckets=99).current().buckets == 4
