import csv
import datetime as dt
import glob
import io
import os
import zipfile

import pytest

from tests import brute
from tests.helpers import assert_matches
from trunkline.operators import cdr as cdr_ops
from trunkline.plans import cdr


def _python_line(rec) -> str:
    buf = io.StringIO()
    csv.writer(buf).writerow([rec[c] for c in cdr_ops.CDR_COLUMNS])
    return buf.getvalue()[:-2]


def _as_text(rec) -> list[str]:
    return ["" if rec[c] is None else str(rec[c]) for c in cdr_ops.CDR_COLUMNS]


@pytest.mark.parametrize("job,sql", [
    (cdr.cdr_range_filter, cdr.RANGE_SQL),
    (cdr.cdr_device_filter, cdr.DEVICE_SQL),
])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_filters_match_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_matches(job(spark, tables), tables, sql)


def test_request_bounds_rules():
    lo, hi = cdr_ops.request_bounds("2026-03-10", "2026-03-20", "08:00", "18:00")
    assert (str(lo), str(hi)) == ("2026-03-10 08:00:00", "2026-03-20 18:00:01")
    lo, hi = cdr_ops.request_bounds("2026-03-10", "2026-03-20")
    assert (str(lo), str(hi)) == ("2026-03-10 00:00:00", "2026-03-21 00:00:00")


def test_device_zero_means_every_device(spark, sf001):
    assert cdr.cdr_device_filter(spark, sf001, 0).count() == cdr.cdr_device_filter(spark, sf001, None).count()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_csv_lines_match_python_csv_writer_and_files_round_trip(spark, request, folder, scratch):
    tables = request.getfixturevalue(folder)
    got = cdr.cdr_csv_export(spark, tables, out_dir=scratch).collect()
    for r in got:
        assert r["line"] == _python_line(r.asDict()), r
    files = glob.glob(os.path.join(scratch, "*.csv"))
    assert files and not glob.glob(os.path.join(scratch, ".tmp-*"))
    back = []
    for f in files:
        raw = open(f, "rb").read()
        assert raw.startswith((cdr_ops.CSV_HEADER + "\r\n").encode())
        back.extend(list(csv.reader(io.StringIO(raw.decode("utf-8"), newline="")))[1:])
    want = [_as_text(r) for r in brute.table(tables, "cdr")]
    assert sorted(back) == sorted(want)


def test_zip_archives_round_trip(spark, sf001, scratch):
    manifest = cdr.zip_archive_export(spark, sf001, out_dir=scratch).collect()
    assert sum(m["rows"] for m in manifest) == len(brute.table(sf001, "cdr"))
    back = []
    for m in manifest:
        assert m["archive"].endswith(".zip") and m["entry"].endswith(".csv")
        with zipfile.ZipFile(os.path.join(scratch, m["archive"])) as zf:
            assert zf.namelist() == [m["entry"]]
            assert zf.getinfo(m["entry"]).compress_type == zipfile.ZIP_DEFLATED
            text = zf.read(m["entry"]).decode("utf-8")
        rows = list(csv.reader(io.StringIO(text, newline="")))
        assert rows[0] == list(cdr_ops.CDR_COLUMNS)
        assert len(rows) - 1 == m["rows"]
        back.extend(rows[1:])
    want = [_as_text(r) for r in brute.table(sf001, "cdr")]
    assert sorted(back) == sorted(want)
    assert not glob.glob(os.path.join(scratch, ".tmp-*"))


def test_request_export_is_one_ordered_archive(spark, sf001, scratch):
    rows = cdr.cdr_export(spark, sf001, out_dir=scratch)
    assert_matches(rows, sf001, cdr.RANGE_DEVICE_SQL)
    archives = glob.glob(os.path.join(scratch, "cdr_*.zip"))
    assert len(archives) == 1
    with zipfile.ZipFile(archives[0]) as zf:
        (entry,) = zf.namelist()
        text = zf.read(entry).decode("utf-8")
    lines = list(csv.reader(io.StringIO(text, newline="")))[1:]
    ordered = sorted(rows.collect(), key=lambda r: (r["call_ts"], r["call_id"]))
    assert lines == [_as_text(r.asDict()) for r in ordered]


def test_empty_export_is_header_only(spark, sf001, scratch):
    calls = cdr.cdr_device_filter(spark, sf001, -1)
    path = cdr.export_calls_zip(calls, scratch, dt.datetime(2026, 3, 21, 7, 5, 9))
    assert path == f"file://{scratch}/cdr_20260321_070509.zip"
    with zipfile.ZipFile(path.removeprefix("file://")) as zf:
        assert zf.read(zf.namelist()[0]) == (cdr_ops.CSV_HEADER + "\r\n").encode()


def test_export_is_the_same_archive_from_one_task_or_many(spark, sf001, scratch):
    calls = cdr.cdr_device_filter(spark, sf001, None).dropDuplicates(["call_ts", "call_id"])
    texts = []
    for partitions in ("1", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        try:
            path = cdr.export_calls_zip(calls, f"{scratch}/{partitions}", dt.datetime(2026, 3, 21))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
            spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        with zipfile.ZipFile(path.removeprefix("file://")) as zf:
            assert zf.testzip() is None
            (entry,) = zf.namelist()
            texts.append((entry, zf.read(entry)))
    assert texts[0] == texts[1] and texts[0][1].count(b"\r\n") > calls.count()


def test_peak_concurrency_by_hand(spark):
    at = lambda day, hour, minute: dt.datetime(2026, 3, day, hour, minute)
    calls = [  # made up for the test: device, start, seconds
        (7, at(1, 10, 0), 600), (7, at(1, 10, 5), 300), (7, at(1, 10, 10), 60), (7, at(1, 23, 50), 1200),
        (0, at(1, 9, 0), 60), (None, at(1, 9, 0), 60), (7, at(2, 12, 0), 0), (7, at(2, 12, 0), None),
        (8, at(1, 23, 0), 3600), (8, at(1, 12, 0), 1), (8, at(1, 13, 0), 1),
    ]
    df = spark.createDataFrame(calls, "device_id bigint, call_ts timestamp_ntz, duration_s bigint")
    got = {(r.device_id, r.day.day): (r.peak_calls, r.peak_at) for r in cdr_ops.peak_concurrency(df).collect()}
    assert got == {
        (7, 1): (2, at(1, 10, 5)), (7, 2): (1, at(2, 0, 0)), (0, 1): (1, at(1, 9, 0)), (8, 1): (1, at(1, 12, 0)),
    }


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_disposition_summary_matches_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_matches(cdr.cdr_disposition_summary(spark, tables), tables, cdr.DISPOSITION_SUMMARY_SQL)
