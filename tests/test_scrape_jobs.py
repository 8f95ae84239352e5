import html

import pytest

from tests import brute
from tests.helpers import assert_matches, rows_of
from trunkline.plans import scrape


def _rows(df):
    return rows_of(df.toPandas())


def _sorted(rows):
    import pandas as pd

    return rows_of(pd.DataFrame(rows))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_route_catalog_matches_python_regex(spark, request, folder):
    tables = request.getfixturevalue(folder)
    want = brute.route_catalog(brute.table(tables, "route_pages"))
    got = _rows(scrape.route_catalog(spark, tables))
    assert got == _sorted(want)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_chart_points_match_python_regex(spark, request, folder):
    tables = request.getfixturevalue(folder)
    charts = brute.table(tables, "chart_pages")
    assert _rows(scrape.sip_chart_counts(spark, tables)) == _sorted(brute.chart_points(charts))
    assert _rows(scrape.sip_chart_counts_raw(spark, tables)) == _sorted(brute.chart_points_raw(charts))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_unescape_matches_python(spark, request, folder):
    tables = request.getfixturevalue(folder)
    charts = brute.table(tables, "chart_pages")
    want = [(c["cycle_id"], c["route_id"], c["collected_at"], c["route"],
             None if c["route"] is None else html.unescape(c["route"])) for c in charts]
    assert _rows(scrape.unescape_labels(spark, tables)) == _sorted(want)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_scrape_monitor_matches_python(spark, request, folder):
    tables = request.getfixturevalue(folder)
    pts = brute.chart_points(brute.table(tables, "chart_pages"))
    flagged = brute.monitor(((p[0], p[1], p[3]), p[6], p[7]) for p in pts)
    got = {(r["cycle_id"], r["server"], r["route"]): (r["total"], r["answered"], r["asr"], r["sip_mix"])
           for r in scrape.sip_scrape_monitor(spark, tables).collect()}
    assert got.keys() == flagged.keys()
    for k, v in flagged.items():
        assert got[k][:2] == v[:2] and abs(got[k][2] - v[2]) < 1e-9 and got[k][3] == v[3]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_outbox_has_one_message_per_healthy_cycle(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = scrape.sip_report_outbox(spark, tables)
    assert_matches(got.select("cycle_id", "server", "subject"), tables, scrape.SUBJECTS_FOR_HEALTHY_CYCLES_SQL)
    flagged = scrape.sip_scrape_monitor(spark, tables).groupBy("cycle_id").count().collect()
    counts = {r["cycle_id"]: r["count"] for r in flagged}
    for r in got.collect():
        assert r["n_flagged"] == counts.get(r["cycle_id"], 0)
        assert r["html"].count("<tr><td") == max(1, r["n_flagged"])
        assert "<th>Route</th><th>Total</th><th>Answered</th><th>ASR</th><th>SIP</th>" in r["html"]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_source_health_matches_python(spark, request, folder):
    tables = request.getfixturevalue(folder)
    charts = brute.table(tables, "chart_pages")
    pts = brute.chart_points(charts, drop_zero=False)
    with_calls = {p[0] for p in pts if p[7] > 0}
    want = []
    for p in brute.table(tables, "route_pages"):
        mine = [c for c in charts if c["cycle_id"] == p["cycle_id"]]
        status = "error" if p["error"] is not None else ("ok" if p["cycle_id"] in with_calls else "empty")
        want.append((p["cycle_id"], p["server"], status, p["error"], len(mine),
                     sum(c["error"] is not None for c in mine),
                     sum(c["body"] is not None and "Nenhum registro" in c["body"] for c in mine)))
    assert _rows(scrape.source_health(spark, tables)) == _sorted(want)


@pytest.mark.parametrize("job,sql", [
    (scrape.drop_placeholder_routes, scrape.OPTION_COUNTS_SQL),
    (scrape.drop_empty_reports, scrape.REAL_REPORTS_SQL),
    (scrape.trailing_period, scrape.TRAILING_PERIODS_SQL),
    (scrape.format_timestamps, scrape.REQUEST_STAMPS_SQL),
])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_page_job_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_matches(job(spark, tables), tables, sql)
