"""Caller reports, outage recovery, outliers and lasting shifts. Input built here is made up for the test."""

import collections
import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.helpers import assert_matches, duck
from trunkline.operators.callers import caller_overlaps, redial_sessions
from trunkline.operators.outliers import far_above
from trunkline.operators.sip import recovery_times
from trunkline.plans import callers, campaigns, sip, streams
from trunkline.streaming.level_stream import LevelStream, level_changes

START = dt.datetime(2026, 3, 1, 23, 0)
CALLS = "caller string, callee string, call_ts timestamp_ntz, disposition string, duration_s bigint"
COUNTS = "ts timestamp_ntz, server string, route string, sip_label string, calls bigint"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (callers.cdr_redial_sessions, callers.REDIAL_SESSIONS_SQL),
    (callers.cdr_distinct_callees_7d, callers.TRAILING_CALLEES_SQL),
    (campaigns.campaign_error_outliers, campaigns.ERROR_OUTLIERS_SQL),
    (sip.route_recovery_time, sip.RECOVERY_TIMES_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_jobs_match_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert assert_matches(job(spark, tables), tables, sql) > 0


def test_calls_exactly_at_the_gap_open_a_session(spark):
    at = lambda *minutes: [("a", "b", START + dt.timedelta(minutes=m), "BUSY", 1) for m in minutes]
    calls = spark.createDataFrame([*at(0, 14, 29, 43.99), ("a", "b", START + dt.timedelta(minutes=40), "answered", 1), *at(80), ("a", None, START, "BUSY", 1)], CALLS)
    got = sorted(tuple(r)[2:] for r in redial_sessions(calls).collect())
    later = lambda m: START + dt.timedelta(minutes=m)
    assert got == [(later(0), later(14), 2, None, 2), (later(29), later(43.99), 3, later(40), 1)]


def _overlaps(calls):
    """Pairs, seconds and first moment by comparing all calls of each caller."""
    found = {}
    for caller, own in itertools.groupby(sorted((c for c in calls if c[4]), key=lambda c: c[0]), key=lambda c: c[0]):
        spans = [(c[2], c[2] + dt.timedelta(seconds=c[4])) for c in own]
        common = [(max(a[0], b[0]), min(a[1], b[1])) for a, b in itertools.combinations(spans, 2)]
        common = sorted(c for c in common if c[0] < c[1])
        if common:
            seconds, reach = 0.0, common[0][0]
            for start, end in common:
                seconds += max(0.0, (end - max(start, reach)).total_seconds())
                reach = max(reach, end)
            found[caller] = (len(common), pytest.approx(seconds), common[0][0])
    return found


def test_overlaps_equal_brute_force(spark, sf001):
    rng = random.Random(3)
    made = [(rng.choice("abcdef"), "x", START + dt.timedelta(minutes=rng.randrange(0, 3000, 10)), "", rng.choice([None, 0, 600, 1200, 90_000])) for _ in range(150)]
    made += [("g", "x", START, "", 3600), ("g", "x", START + dt.timedelta(hours=1), "", 60), ("h", "x", START, "", 7200), ("h", "x", START + dt.timedelta(hours=1), "", 7200)]
    landed = [tuple(r[c] for c in ("caller", "callee", "call_ts", "disposition", "duration_s")) for r in brute.table(sf001, "caller_calls")]
    for calls, df in ((made, spark.createDataFrame(made, CALLS)), (landed, spark.read.parquet(f"{sf001}/caller_calls.parquet"))):
        assert {r["caller"]: tuple(r)[1:] for r in caller_overlaps(df).collect()} == _overlaps(calls) != {}


def test_recovery_of_outages_by_hand(spark):
    # Answered calls of 100 per period; None is a period without calls.
    periods = [80, 0, 0, 90, 60, 90, 90, 90, 0, None, 0, 80]
    rows = [(START + dt.timedelta(minutes=20 * i), "gw", "r", label, n) for i, ok in enumerate(periods) if ok is not None for label, n in (("200", ok), ("486", 100 - ok))]
    got = sorted(tuple(r)[2:] for r in recovery_times(spark.createDataFrame(rows, COUNTS)).collect())
    at = lambda i: START + dt.timedelta(minutes=20 * i)
    usual = pytest.approx(sum(p or 0 for p in periods) / 11)
    assert got == [(at(1), at(3), usual, at(3), 0), (at(8), at(9), usual, None, None), (at(10), at(11), usual, None, None)]


def test_outliers_are_found_however_rows_are_spread(spark):
    rows = [("even", i, 0.01 * (i % 5)) for i in range(1000)] + [("even", 5000, 0.5), ("alone", 1, 0.9), ("zero", 1, 0.0), ("zero", 2, 0.0), ("zero", 3, 0.06)]
    df = spark.createDataFrame(rows, "client string, id int, share double")
    for parts in (1, 7):
        got = {(r["client"], r["id"]): (r["usual"], r["spread"]) for r in far_above(df.repartition(parts), ["client"], "share").collect()}
        assert got == {("even", 5000): (0.02, pytest.approx(0.01)), ("zero", 3): (0.0, 0.0)}


def test_a_level_is_left_for_good_only():
    day = lambda *asr: ([100] * len(asr), list(asr))
    assert level_changes(*day(50, 50, 50, 70, 70, 50, 50, 50)) == []
    assert level_changes(*day(50, 50, 70, 70, 70, 70, 70)) == [(3, pytest.approx(170 / 3), 70.0)]
    assert level_changes(*day(50, 50, 50, 40, 40, 40, 20, 20, 20)) == [(3, 50.0, 40.0), (6, 40.0, 20.0)]


def test_change_points_after_a_restart_equal_a_sequential_pass(spark, sf001, scratch):
    rows = spark.read.parquet(f"{sf001}/sip_watch.parquet").withColumn("part", F.pmod(F.xxhash64("obs_id"), F.lit(4)))
    for parts in ((0, 1), (2, 3)):
        for part in parts:
            rows.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        stream = LevelStream(spark, f"{scratch}/landing", f"{scratch}/state", max_files_per_trigger=1)
        stream.run()
    stream._apply(rows.where("part = 0").drop("part"), 0)  # a replay, as after a failure
    daily = duck(sf001, """SELECT server, route, CAST(ts AS DATE) AS day, CAST(sum(calls) AS BIGINT) AS n,
        CAST(coalesce(sum(calls) FILTER (WHERE regexp_extract(sip_label, '[0-9]{3}') = '200'), 0) AS BIGINT) AS ok
        FROM sip_watch WHERE calls <> 0 GROUP BY ALL ORDER BY day""")
    days = collections.defaultdict(list)
    for r in daily.itertuples():
        days[r.server, r.route].append((r.day.date(), r.n, r.ok))
    want = {(*key, own[i][0]) for key, own in days.items() for i, _, _ in level_changes([d[1] for d in own], [d[2] for d in own])}
    got = [tuple(r)[:3] for r in streams.sip_asr_change_points(spark, sf001).collect()]
    assert set(got) == want == {tuple(r)[:3] for r in stream.changes().collect()} and len(got) == len(want) > 0
