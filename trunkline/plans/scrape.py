"""SIP jobs over landed collector pages: route lists (``route_pages``) and
route chart responses (``chart_pages``)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trunkline.functions.formatting import format_wallclock
from trunkline.functions.periods import trailing_period as trailing_period_expr
from trunkline.functions.text import html_escape, html_unescape
from trunkline.operators import reports
from trunkline.operators import sip as sip_ops
from trunkline.session import materialize, new_run_dir, qualified, read_table
from trunkline.sinks.files import write_text_files
from trunkline.sources import sip_pages
from trunkline.sources.fetch import visit_servers

THRESHOLD = 5.0
LOOKBACK_MINUTES = 20
# Header of the browser collector's CSV, as it writes it.
RAW_CSV_HEADER = "rota,sip_code,quantidade"


def _routes(spark, tables_dir):
    return read_table(spark, tables_dir, "route_pages")


def _charts(spark, tables_dir):
    return read_table(spark, tables_dir, "chart_pages")


def route_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route id and trimmed name of every option of every route page."""
    return sip_pages.route_catalog(_routes(spark, tables_dir))


def browser_route_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The routes that the browser collector goes through on every route page."""
    return sip_pages.browser_routes(_routes(spark, tables_dir))


def drop_placeholder_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Options scraped per route page, and those kept without the placeholder."""
    return sip_pages.option_counts(_routes(spark, tables_dir))


def drop_empty_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart responses that are real reports."""
    return sip_pages.real_reports(_charts(spark, tables_dir)).select("cycle_id", "route_id", "collected_at")


def unescape_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route names of chart responses with HTML references decoded once."""
    charts = _charts(spark, tables_dir)
    return charts.select("cycle_id", "route_id", "collected_at", "route", html_unescape("route").alias("route_text"))


def sip_chart_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Response-label counts decoded from real chart reports."""
    return sip_pages.chart_points(_charts(spark, tables_dir)).select(
        "cycle_id", "server", "route_id", "route", "collected_at", "point_pos", "sip_label", "calls"
    )


def sip_chart_counts_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart points under the browser collector's stricter rules."""
    return sip_pages.chart_points_raw(_charts(spark, tables_dir)).select(
        "cycle_id", "server", "route_id", "route", "collected_at", "point_pos", "sip_label", "calls"
    )


def union_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collected counts and chart-decoded counts as one tagged observation set."""
    counts = read_table(spark, tables_dir, "sip_counts").select(
        F.lit("counts").alias("source"), "ts", "server", "route", "sip_label", "calls"
    )
    charts = sip_pages.chart_points(_charts(spark, tables_dir)).select(
        F.lit("charts").alias("source"), F.col("collected_at").alias("ts"), "server", "route", "sip_label", "calls"
    )
    return counts.unionByName(charts)


def _cycle_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    points = sip_pages.chart_points(_charts(spark, tables_dir))
    return sip_ops.monitor(points, keys=("cycle_id", "server", "route"), threshold=THRESHOLD,
                           rank_within=("cycle_id",))


def sip_scrape_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes under 5% ASR per collection cycle, rebuilt from chart pages."""
    return _cycle_monitor(spark, tables_dir).select(
        "cycle_id", "server", "route", "total", "answered", "asr", "sip_mix", "position"
    )


def _write_outbox(messages: DataFrame, folder: str) -> DataFrame:
    """Write messages to the ``outbox`` table of ``folder`` and return them as written."""
    path = f"{folder.rstrip('/')}/outbox"
    messages.write.parquet(path)
    return messages.sparkSession.read.parquet(path)


def sip_report_outbox(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One alert message per healthy collection cycle, written to an outbox
    table for the mailer; failed cycles get none."""
    flagged = _cycle_monitor(spark, tables_dir)
    route_html = html_escape(html_unescape(F.col("route")))
    rows = reports.report_rows(flagged, ["cycle_id"], route_html)
    healthy = _routes(spark, tables_dir).where(F.col("error").isNull()).select("cycle_id", "server", "fetched_at")
    out = reports.render_outbox(healthy, rows, ["cycle_id"], F.col("fetched_at"), THRESHOLD)
    out = out.select("cycle_id", "server", "subject", "n_flagged", "html")
    return _write_outbox(out, out_dir or new_run_dir(spark, "sip_report_outbox"))


def collect_live(visits: DataFrame, fetch: Callable[[dict, str | None], object], folder: str, pause_s: float = 0.0) -> DataFrame:
    """Collect statistics from live servers and report their routes under 5% ASR per visit.

    ``fetch`` and ``pause_s`` are those of ``sources.fetch.visit_servers``.  One message per visit that
    did not fail is written to ``folder`` as the ``outbox`` table, and every failed visit and route to
    ``failed``."""
    answers, failed = visit_servers(visits, fetch, pause_s)
    failed.write.parquet(f"{folder.rstrip('/')}/failed")
    charts, pages = answers.where("route_id IS NOT NULL"), answers.where("route_id IS NULL")
    points = sip_pages.chart_points(charts, keep=("visit_id", "server", "route"))
    flagged = materialize(sip_ops.monitor(points, keys=("visit_id", "server", "route"), threshold=THRESHOLD, rank_within=("visit_id",)))
    rows = reports.report_rows(flagged, ["visit_id"], html_escape(html_unescape(F.col("route"))))
    messages = reports.render_outbox(pages.select("visit_id", "server", "asked_at"), rows, ["visit_id"], F.col("asked_at"), THRESHOLD)
    _write_outbox(messages.select("visit_id", "server", "subject", "html"), folder)
    return flagged.select("visit_id", "server", "route", "total", "answered", "asr", "sip_mix", "position")


def sip_live_monitor(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Routes under 5% ASR per live visit, with ``sip_service`` answering for the servers."""
    def fetch(visit: dict, route_id: str | None) -> object:
        if route_id is None:
            return visit["page_status"], visit["route_page"]
        return next((c["body"] for c in visit["charts"] or [] if c and c["route_id"] == route_id), None)

    visits = read_table(spark, tables_dir, "sip_service")
    return collect_live(visits, fetch, out_dir or new_run_dir(spark, "sip_live_monitor"))


def source_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per collection cycle: ``error``, ``empty`` or ``ok``, with route counts."""
    charts = _charts(spark, tables_dir)
    pts = sip_pages.chart_points(charts, keep=("cycle_id",), drop_zero=False)
    with_calls = pts.where(F.col("calls") > 0).groupBy("cycle_id").agg(F.lit(True).alias("has_calls"))
    listed = charts.groupBy("cycle_id").agg(
        F.count(F.lit(1)).alias("routes_listed"),
        F.count(F.when(F.col("error").isNotNull(), 1)).alias("routes_failed"),
        F.count(F.when(F.col("body").contains(sip_pages.EMPTY_REPORT_MARKER), 1)).alias("routes_empty"),
    )
    pages = _routes(spark, tables_dir).select("cycle_id", "server", "error")
    joined = pages.join(listed, "cycle_id", "left").join(with_calls, "cycle_id", "left")
    status = (
        F.when(F.col("error").isNotNull(), "error")
        .when(F.col("has_calls").isNull(), "empty")
        .otherwise("ok")
    )
    return joined.select(
        "cycle_id", "server", status.alias("status"), "error",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("routes_listed", "routes_failed", "routes_empty")],
    )


def sip_counts_csv_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The browser collector's ``route,label,count`` lines, one CSV per cycle."""
    pts = sip_pages.chart_points_raw(_charts(spark, tables_dir))
    line = F.concat(
        sip_pages.quoted_csv_text(F.col("route")), F.lit(","),
        sip_pages.quoted_csv_text(F.col("sip_label")), F.lit(","), F.col("calls").cast("string"),
    )
    rows = pts.select("cycle_id", "collected_at", "point_pos", "route", "sip_label", "calls", line.alias("line"))
    name = F.format_string("sip_%d", F.col("cycle_id")).alias("file_key")
    cycles = _charts(spark, tables_dir).select(name, F.lit(RAW_CSV_HEADER).alias("header")).distinct()
    write_text_files(
        rows.select("*", name), qualified(spark, out_dir or new_run_dir(spark, "sip_counts_csv")),
        files=cycles, line_end="\n", order=["collected_at", "point_pos"],
    )
    return rows


def trailing_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20-minute look-back each route page's collection asked for."""
    start, end = trailing_period_expr("fetched_at", LOOKBACK_MINUTES)
    return _routes(spark, tables_dir).select("cycle_id", start.alias("period_start"), end.alias("period_end"))


def format_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request parameters and file stamps of each route page, as spelled."""
    p = _routes(spark, tables_dir)
    return p.select(
        "cycle_id",
        format_wallclock("period_start", "dd/MM/yyyy").alias("date_i"),
        format_wallclock("period_start", "HH:mm").alias("hour_i"),
        format_wallclock("period_end", "dd/MM/yyyy").alias("date_f"),
        format_wallclock("period_end", "HH:mm").alias("hour_f"),
        format_wallclock("fetched_at", "yyyyMMdd_HHmmss").alias("stamp"),
        format_wallclock("fetched_at", "yyyyMMdd").alias("day"),
    )


def route_fanout_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every route of every healthy route page, with its period and the chart
    report landed for it (``fetched`` false when none arrived).

    Against a live site the same routes go through ``sources.fetch.
    fetch_route_reports``; here the landed responses stand in for the fetch.
    """
    pages = _routes(spark, tables_dir).where(F.col("error").isNull())
    start, end = trailing_period_expr("fetched_at", LOOKBACK_MINUTES)
    routes = sip_pages.route_catalog(pages.select("cycle_id", "server", "body", start.alias("period_start"),
                                                  end.alias("period_end")),
                                     keep=("cycle_id", "server", "period_start", "period_end"))
    # A page may list a route twice; it is fetched once, under its first name.
    routes = routes.groupBy("cycle_id", "server", "route_id", "period_start", "period_end").agg(
        F.min_by(F.struct("option_pos", "route"), "option_pos").alias("_first")
    ).select("cycle_id", "server", "route_id", "period_start", "period_end", "_first.*")
    # A report that was fetched again replaces the one before.
    charts = _charts(spark, tables_dir).groupBy("cycle_id", "server", "route_id").agg(
        F.max_by(F.struct("collected_at", "body", "error"), "collected_at").alias("_last")
    ).select("cycle_id", "server", "route_id", "_last.*")
    joined = routes.join(charts, ["cycle_id", "server", "route_id"], "left")
    return joined.select(
        "cycle_id", "server", "option_pos", "route_id", "route", "period_start", "period_end",
        "collected_at", F.col("collected_at").isNotNull().alias("fetched"), "body", "error",
    )


def sip_report_html(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The monitor report of every enabled server over all collected counts,
    written to an outbox table."""
    flagged = sip_ops.monitor(read_table(spark, tables_dir, "sip_counts"), threshold=THRESHOLD)
    rows = reports.report_rows(flagged, ["server"], html_escape(F.col("route")))
    servers = read_table(spark, tables_dir, "sip_servers").where(F.col("enabled")).select("server")
    out = reports.render_outbox(servers, rows, ["server"], F.localtimestamp(), THRESHOLD)
    return _write_outbox(out.select("server", "subject", "n_flagged", "html"), out_dir or new_run_dir(spark, "sip_report_html"))


# ---------------------------------------------------------------------------
# Equivalent DuckDB statements.

_WS = r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

OPTION_COUNTS_SQL = r"""
WITH m AS (
  SELECT cycle_id, regexp_extract_all(body, '<option value="([0-9]+)"[^\n]*?>([^\n]*?)</option>', 1) AS ids
  FROM route_pages WHERE body IS NOT NULL)
SELECT cycle_id, CAST(len(ids) AS BIGINT) AS options,
       CAST(len(list_filter(ids, lambda x: x <> '0')) AS BIGINT) AS kept
FROM m
"""
REAL_REPORTS_SQL = """
SELECT cycle_id, route_id, collected_at FROM chart_pages
WHERE error IS NULL AND NOT contains(body, 'Nenhum registro')
"""
SUBJECTS_FOR_HEALTHY_CYCLES_SQL = """
SELECT cycle_id, server, 'Monitor SIP - ' || server || ' - ASR abaixo de 5%' AS subject
FROM route_pages WHERE error IS NULL
"""
TRAILING_PERIODS_SQL = """
SELECT cycle_id, date_trunc('minute', fetched_at) - INTERVAL 20 MINUTE AS period_start,
       date_trunc('minute', fetched_at) AS period_end
FROM route_pages
"""
REQUEST_STAMPS_SQL = """
SELECT cycle_id, strftime(period_start, '%d/%m/%Y') AS date_i, strftime(period_start, '%H:%M') AS hour_i,
       strftime(period_end, '%d/%m/%Y') AS date_f, strftime(period_end, '%H:%M') AS hour_f,
       strftime(fetched_at, '%Y%m%d_%H%M%S') AS stamp, strftime(fetched_at, '%Y%m%d') AS day
FROM route_pages
"""
