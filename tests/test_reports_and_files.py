import glob
import os

import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.helpers import rows_of
from trunkline.operators import sip as ops
from trunkline.plans import scrape, sip


def test_browser_csv_one_file_per_cycle(spark, sf001, scratch):
    rows = scrape.sip_counts_csv_export(spark, sf001, out_dir=scratch).collect()
    by_cycle = {}
    for r in sorted(rows, key=lambda r: (r["cycle_id"], r["collected_at"], r["point_pos"])):
        by_cycle.setdefault(r["cycle_id"], []).append(r["line"])
    files = glob.glob(os.path.join(scratch, "sip_*.csv"))
    cycles = {c["cycle_id"] for c in brute.table(sf001, "chart_pages")}
    assert len(files) == len(cycles) >= len(by_cycle)
    for cycle in cycles:
        lines = by_cycle.get(cycle, [])
        data = open(os.path.join(scratch, f"sip_{cycle}.csv"), encoding="utf-8").read()
        assert data == "rota,sip_code,quantidade\n" + "".join(x + "\n" for x in lines)
    raw = brute.chart_points_raw(brute.table(sf001, "chart_pages"))
    assert len(rows) == len(raw)
    r = rows[0]
    assert r["line"] == '"%s","%s",%d' % (r["route"].replace('"', '""'), r["sip_label"].replace('"', '""'), r["calls"])


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_server_reports_cover_enabled_servers(spark, request, folder):
    tables = request.getfixturevalue(folder)
    reports = {r["server"]: r for r in scrape.sip_report_html(spark, tables).collect()}
    servers = {s["server"] for s in brute.table(tables, "sip_servers") if s["enabled"]}
    assert set(reports) == servers
    flagged = sip.sip_monitor(spark, tables).collect()
    for server, rep in reports.items():
        mine = sorted((f for f in flagged if f["server"] == server), key=lambda f: f["position"])
        assert rep["n_flagged"] == len(mine)
        assert rep["subject"] == f"Monitor SIP - {server} - ASR abaixo de 5%"
        if not mine:
            assert "No route is under 5% ASR." in rep["html"]
        positions = [rep["html"].index(f"<td>{f['route']}</td>") for f in mine if "&" not in f["route"]]
        assert positions == sorted(positions)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    obs = spark.read.parquet(f"{sf001}/sip_counts.parquet")
    one = ops.monitor(obs.repartition(1))
    many = ops.monitor(obs.repartition(13, "obs_id"))
    assert rows_of(one.toPandas()) == rows_of(many.toPandas())


def test_answered_within_total_and_shares_at_most_100(spark, sf001):
    stats = ops.route_stats(spark.read.parquet(f"{sf001}/sip_counts.parquet"), with_mix=False)
    assert stats.where((F.col("answered") < 0) | (F.col("answered") > F.col("total"))).count() == 0
    shares = ops.code_shares(spark.read.parquet(f"{sf001}/sip_counts.parquet"))
    over = shares.groupBy("server", "route").agg(F.sum("share_pct").alias("s")).where(F.col("s") > 100 + 1e-9)
    assert over.count() == 0
