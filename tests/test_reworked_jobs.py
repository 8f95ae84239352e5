"""Late calls, quarantines, live fetches and the reports built on them. Input built here is made up for the test."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.helpers import assert_matches, rows_of
from trunkline.operators import campaigns as ops
from trunkline.plans import campaigns, scrape, sip
from trunkline.sources import sip_pages
from trunkline.streaming.campaign_stream import CampaignLoadStream
from trunkline.streaming.sip_stream import PeriodMonitorStream

COUNTS = "ts timestamp_ntz, server string, route string, sip_label string, calls bigint"
ROWS = "run_id bigint, landed_at timestamp_ntz, page_start bigint, row_pos int, cells array<string>"


def _counts(spark, rows):
    return spark.createDataFrame([(dt.datetime(2026, 3, 1, 10, minute), "gw", route, label, n) for minute, route, label, n in rows], COUNTS)


def _cells(cid, time="2026-03-09 10:00:00", sent="9"):
    return [cid, "Promo", "Camp", "CC", "Client", time, "10", sent, "1", "0", "R$ 1,00"]


def _landed(spark, runs):
    rows = [(run, dt.datetime(2026, 3, 10) + dt.timedelta(days=run), 0, i, cells) for run, rows in runs.items() for i, cells in enumerate(rows)]
    return spark.createDataFrame(rows, ROWS)


def test_late_answers_clear_a_days_only_flagged_route(spark, scratch):
    landing = f"{scratch}/landing"
    monitor = PeriodMonitorStream(spark, landing, f"{scratch}/state")
    _counts(spark, [(1, "r", "486 Busy", 10)]).write.parquet(landing)
    monitor.run()
    assert [(r["total"], r["asr"]) for r in monitor.results().collect()] == [(10, 0.0)]
    _counts(spark, [(2, "r", "200 OK", 10)]).write.mode("append").parquet(landing)
    monitor.run()
    assert monitor.results().collect() == []


def test_outcomes_and_quarantine_of_each_kind_of_row(spark, sf001, scratch):
    rows = [_cells("1"), _cells("1"), _cells("n/a"), _cells("2", time="2026-03-09 07:04:60"), _cells("2"), _cells("3")[:5]]
    df = _landed(spark, {1: rows + [rows[0]]})
    found = {r["row_pos"]: (r["outcome"], r["reject_reason"]) for r in ops.classify_rows(df).collect()}
    assert [found[i][0] for i in range(7)] == ["accepted", "duplicate", "bad_id", "rejected", "duplicate", "too_short", "duplicate"]
    kept = {r["row_pos"]: r["reject_reason"] for r in ops.quarantined(ops.classify_rows(df)).collect()}
    assert kept == {2: "campaign_id", 3: "registered_at"}
    copies = df.where("row_pos = 0").union(df.where("row_pos = 0"))
    assert sorted(r["outcome"] for r in ops.classify_rows(copies).collect()) == ["accepted", "duplicate"]


def test_run_in_two_files_stops_the_stream(spark, sf001, scratch):
    types = spark.read.parquet(f"{sf001}/campaign_types.parquet")
    stream = CampaignLoadStream(spark, f"{scratch}/landing", types, f"{scratch}/state", f"{sf001}/campaigns.parquet")
    _landed(spark, {1: [_cells("1")]}).coalesce(1).write.parquet(f"{scratch}/landing")
    stream.run()
    version = stream.table.current()
    _landed(spark, {1: [_cells("2")]}).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
    with pytest.raises(Exception, match="several files"):
        stream.run()
    assert stream.table.current() == version


def test_load_changes_agree_with_the_loaded_table(spark, sf001):
    before = {r["campaign_id"]: r for r in brute.table(sf001, "campaigns")}
    after = {r["campaign_id"]: r.asDict() for r in campaigns.campaign_cells_load(spark, sf001).collect()}
    got = {r["campaign_id"]: (r["change"], r["changed"]) for r in campaigns.campaign_load_changes(spark, sf001).collect()}
    for cid, row in after.items():
        if cid not in before:
            assert got[cid] == ("inserted", [])
        else:
            changed = [c for c in ops.CAMPAIGN_COLUMNS[1:] if row[c] != before[cid][c]]
            assert got.get(cid, ("unchanged", [])) == ("updated" if changed else "unchanged", changed)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_client_costs_match_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_matches(campaigns.campaign_cost_by_client(spark, tables), tables, campaigns.CLIENT_COSTS_SQL)


def test_streaks_by_hand(spark, scratch):
    rows = [(1, "a", "486", 5), (21, "a", "486", 5), (41, "a", "200", 9), (1, "b", "503", 2), (41, "b", "", 3), (21, "c", "200", 1)]
    counts = _counts(spark, rows).union(spark.createDataFrame([(dt.datetime(2026, 3, 1, 11, 0), "gw", "b", "486", 1)], COUNTS))
    counts.write.parquet(f"{scratch}/sip_counts.parquet")
    got = sorted((r["route"], r["streak_start"].strftime("%H:%M"), r["streak_end"].strftime("%H:%M"), r["periods"], r["total"])
                 for r in sip.route_degradation_streak(spark, scratch).collect())
    assert got == [("a", "10:00", "10:40", 2, 10), ("b", "10:00", "10:20", 1, 2), ("b", "10:40", "11:20", 2, 4)]


def test_browser_routes_and_catalog_names(spark):
    body = ('<select id="other"><option value="9">no</option></select><select class="x" id="txtRota"><option value="">all</option>'
            '<option value="0">Todas</option>\n<option value="a1"\n selected> R&amp;D\n  x </option><option value="7">\tSete </option></select>')
    pages = spark.createDataFrame([(1, "gw", body), (2, "gw", None), (3, "gw", "<p>login</p>")], "cycle_id bigint, server string, body string")
    got = [(r["cycle_id"], r["option_pos"], r["route_id"], r["route"]) for r in sip_pages.browser_routes(pages).collect()]
    assert got == [(1, 0, "0", "Todas"), (1, 1, "a1", "R&D\n  x"), (1, 2, "7", "Sete")]
    assert [r["route"] for r in sip_pages.route_catalog(pages).collect()] == ["no", "Sete"]


def test_fanout_has_one_row_per_listed_route(spark, sf001):
    got = scrape.route_fanout_scan(spark, sf001)
    assert got.count() == got.select("cycle_id", "route_id").distinct().count() > 0


def test_union_keeps_both_sources_whole(spark, sf001):
    got = {r["source"]: r["n"] for r in scrape.union_sources(spark, sf001).groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert got == {"counts": len(brute.table(sf001, "sip_counts")), "charts": len(brute.chart_points(brute.table(sf001, "chart_pages")))}


def test_reports_are_written_to_an_outbox(spark, sf001, scratch):
    shown = scrape.sip_report_outbox(spark, sf001, scratch).toPandas()
    assert rows_of(spark.read.parquet(f"{scratch}/outbox").toPandas()) == rows_of(shown) != []
