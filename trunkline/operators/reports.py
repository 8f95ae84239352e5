"""Alert reports for the route monitor, built as an outbox table.

Each message is one row ``(…group, subject, n_flagged, html)``.  Table rows
are formatted on the JVM with ``format_string``-style concatenation and
joined per group in report order; the number of rows in a message is the
number of flagged routes of one server, which is bounded by its routes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trunkline.functions.formatting import alert_subject, format_percent, format_wallclock
from trunkline.functions.text import html_escape

PLACEHOLDER_ROW = '<tr><td colspan="5">No route is under {threshold}% ASR.</td></tr>'


def _threshold_text(threshold: float) -> str:
    return str(int(threshold)) if float(threshold).is_integer() else str(threshold)


def report_row(route_html: Column) -> Column:
    """One ``<tr>`` of the report: route, total, answered, ASR and code mix."""
    return F.concat(
        F.lit("<tr><td>"), route_html,
        F.lit("</td><td>"), F.col("total").cast("string"),
        F.lit("</td><td>"), F.col("answered").cast("string"),
        F.lit("</td><td>"), format_percent("asr", 2),
        F.lit("</td><td>"), html_escape(F.col("sip_mix")),
        F.lit("</td></tr>"),
    )


def report_rows(flagged: DataFrame, group: Sequence[str], route_html: Column) -> DataFrame:
    """Per group: the rows of its flagged routes in ``position`` order."""
    rows = flagged.select(*group, "position", report_row(route_html).alias("tr"))
    agg = rows.groupBy(*group).agg(F.array_sort(F.collect_list(F.struct("position", "tr"))).alias("_rows"))
    return agg.select(
        *group,
        F.size("_rows").cast("int").alias("n_flagged"),
        F.array_join(F.transform("_rows", lambda r: r["tr"]), "").alias("rows_html"),
    )


def render_outbox(
    recipients: DataFrame,
    rows: DataFrame,
    group: Sequence[str],
    report_time: Column,
    threshold: float = 5.0,
) -> DataFrame:
    """Left-join every recipient group to its report rows and render the
    message.  A group without flagged routes gets the placeholder row."""
    t = _threshold_text(threshold)
    joined = recipients.join(rows, list(group), "left")
    body_rows = F.coalesce(F.col("rows_html"), F.lit(PLACEHOLDER_ROW.format(threshold=t)))
    body_rows = F.when(F.col("rows_html") == "", F.lit(PLACEHOLDER_ROW.format(threshold=t))).otherwise(body_rows)
    server = html_escape(F.col("server"))
    html = F.concat(
        F.lit("<!DOCTYPE html><html><head><meta charset=\"utf-8\"><title>SIP route monitor - "), server,
        F.lit("</title></head><body><h2>SIP route monitor - "), server,
        F.lit("</h2><p>Report time: "), F.coalesce(format_wallclock(report_time, "dd/MM/yyyy HH:mm:ss"), F.lit("")),
        F.lit(f"</p><p>Routes with ASR under {t}%.</p>"),
        F.lit("<table border=\"1\"><thead><tr><th>Route</th><th>Total</th><th>Answered</th>"
              "<th>ASR</th><th>SIP</th></tr></thead><tbody>"),
        body_rows,
        F.lit("</tbody></table></body></html>"),
    )
    return joined.select(
        *group,
        *([] if "server" in group else ["server"]),
        alert_subject("server", threshold).alias("subject"),
        F.coalesce(F.col("n_flagged"), F.lit(0)).cast("int").alias("n_flagged"),
        html.alias("html"),
    )
