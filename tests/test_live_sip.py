"""Live collection of SIP statistics. Servers and pages are made up for the test."""

import collections
import datetime as dt
import re

import pytest

from tests import brute
from trunkline.plans import scrape

VISIT = "visit_id bigint, server string, asked_at timestamp_ntz"
AT = dt.datetime(2026, 3, 1, 10)
PAGE = '<select id="txtRota"><option value="0">Todas</option><option value="1">A &amp; B</option>\n<option value="2"> C </option>\n<option value="2"> C </option></select>'


def test_the_fetched_page_decides_what_is_asked_for(spark, scratch):
    def fetch(visit, route_id):
        with open(f"{scratch}/asked-{visit['server']}", "a") as log:
            log.write(f"{route_id};")
        if visit["server"] == "down":
            raise TimeoutError("no route to host")
        if route_id is None:
            return (200, PAGE) if visit["server"] == "up" else (500, "busy")
        return "[{name:'486 Busy', y:50}, {name:'200 OK', y:1}]" if route_id == "2" else None

    visits = spark.createDataFrame([(i, s, AT) for i, s in enumerate(("up", "down", "busy"))], VISIT)
    got = scrape.collect_live(visits, fetch, f"{scratch}/out").collect()
    assert [tuple(r)[:5] for r in got] == [(0, "up", "C", 102, 2)]
    assert {name: open(f"{scratch}/asked-{name}").read() for name in ("up", "down", "busy")} == {"up": "None;1;2;2;", "down": "None;", "busy": "None;"}
    failed = {(r["server"], r["route_id"]): r["error"] for r in spark.read.parquet(f"{scratch}/out/failed").collect()}
    assert failed == {("up", "1"): "no answer", ("down", None): "TimeoutError: no route to host", ("busy", None): "http 500"}
    (message,) = spark.read.parquet(f"{scratch}/out/outbox").collect()
    assert message["visit_id"] == 0 and "<td>C</td><td>102</td>" in message["html"]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_live_monitor_equals_a_sequential_collection(spark, request, folder):
    tables, want = request.getfixturevalue(folder), {}
    for visit in brute.table(tables, "sip_service"):
        if visit["page_status"] != 200 or visit["route_page"] is None:
            continue
        calls = collections.defaultdict(lambda: [0, 0])
        for route_id, name in re.findall(r'<option value="([0-9]+)".*?>(.*?)</option>', visit["route_page"]):
            body = next((c["body"] for c in visit["charts"] or [] if c["route_id"] == route_id), None)
            if route_id == "0" or body is None or "Nenhum registro" in body:
                continue
            for label, n in re.findall(r"name:\s*'([^']+)'\s*,\s*y:\s*([0-9]+)", body):
                code = re.search("[0-9]{3}", brute.html.unescape(label))
                calls[name.strip()][0] += int(n)
                calls[name.strip()][1] += int(n) * (code is not None and code[0] == "200")
        want |= {(visit["visit_id"], name): (n, ok) for name, (n, ok) in calls.items() if n and ok / n * 100 < 5}
    got = {(r["visit_id"], r["route"]): (r["total"], r["answered"]) for r in scrape.sip_live_monitor(spark, tables).collect()}
    assert got == want and want
