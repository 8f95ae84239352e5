"""Route-selection pages and route chart responses of the SIP statistics site.

Both are decoded with JVM regular expressions: ``regexp_extract_all`` finds
every non-overlapping match left to right, two extractions of the same
pattern stay aligned, and ``arrays_zip`` pairs them.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trunkline.functions.text import WHITESPACE_CLASS, html_unescape

_S = WHITESPACE_CLASS

# One route option: a numeric value and its text, on one line (``[^\n]``
# stands for "any character but a line break"), both repeats lazy.
OPTION_PATTERN = r'<option value="([0-9]+)"[^\n]*?>([^\n]*?)</option>'
# The element that the browser collector takes routes from.
ROUTE_SELECT_ID = "txtRota"
# The id of the "all routes" placeholder option.
PLACEHOLDER_ROUTE_ID = "0"
# A chart point as the collector reads it, with flexible spacing.
POINT_PATTERN = rf"name:{_S}*'([^']+)'{_S}*,{_S}*y:{_S}*([0-9]+)"
# A chart point as the browser collector reads it: exact spacing only.
RAW_POINT_PATTERN = r"name:'([^']+)', y:([0-9]+)"
# Text the site prints instead of a chart when a route had no calls.
EMPTY_REPORT_MARKER = "Nenhum registro"


def trimmed(text: Column) -> Column:
    """``text`` without white space at its ends, line breaks and no-break spaces included."""
    return F.regexp_replace(text, f"^{_S}+|{_S}+$", "")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _pairs(body: Column, pattern: str, first: str, second: str) -> Column:
    return F.arrays_zip(
        F.regexp_extract_all(body, F.lit(pattern), 1).alias(first),
        F.regexp_extract_all(body, F.lit(pattern), 2).alias(second),
    )


def route_options(body: Column | str) -> Column:
    """All option matches of a page as ``array<struct<route_id, name>>``."""
    return _pairs(_col(body), OPTION_PATTERN, "route_id", "name")


def route_catalog(pages: DataFrame, keep: tuple[str, ...] = ("cycle_id", "server")) -> DataFrame:
    """``(…keep, option_pos, route_id, route)`` for every option of every page.

    The placeholder id ``0`` is dropped (``00`` stays); names are trimmed and
    keep their HTML entities; nothing is de-duplicated.  ``option_pos`` counts
    the kept options of a page from 0.
    """
    kept = F.filter(route_options("body"), lambda o: o["route_id"] != PLACEHOLDER_ROUTE_ID)
    exploded = pages.where(F.col("body").isNotNull()).select(
        *keep, F.posexplode(kept).alias("option_pos", "o")
    )
    return exploded.select(
        *keep, "option_pos", F.col("o.route_id").alias("route_id"), trimmed(F.col("o.name")).alias("route")
    )


def page_routes(body: str) -> list[tuple[str, str]]:
    """Id and name of each route on one page, as in :func:`route_catalog`, for
    collectors that must know them while they fetch."""
    return [(value, name.strip()) for value, name in re.findall(OPTION_PATTERN, body) if value != PLACEHOLDER_ROUTE_ID]


class _RouteOptions(HTMLParser):
    """Options of the route selection: value and text, in document order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.inside = self.open = False
        self.options: list[list] = []

    def handle_starttag(self, tag, attrs):
        if tag == "select":
            self.inside = dict(attrs).get("id") == ROUTE_SELECT_ID
        elif tag == "option" and self.inside:
            self.options.append([dict(attrs).get("value"), ""])
            self.open = True

    def handle_endtag(self, tag):
        if tag in ("option", "select"):
            self.open = False
            self.inside = self.inside and tag == "option"

    def handle_data(self, data):
        if self.open:
            self.options[-1][1] += data


@F.pandas_udf(T.ArrayType(T.StructType([T.StructField("route_id", T.StringType()), T.StructField("route", T.StringType())])))
def _selected_routes(bodies: pd.Series) -> pd.Series:
    def options(body: str) -> list[dict]:
        page = _RouteOptions()
        page.feed(body)
        page.close()
        # As in a browser, an option without a value attribute has its text as value.
        named = [(" ".join(text.split()) if value is None else value, text.strip()) for value, text in page.options]
        return [{"route_id": value, "route": text} for value, text in named if value]

    return bodies.map(options)


def browser_routes(pages: DataFrame, keep: tuple[str, ...] = ("cycle_id", "server")) -> DataFrame:
    """``(…keep, option_pos, route_id, route)`` for every option with a value in
    the route selection of a page, whatever the value, names decoded."""
    options = pages.where(F.col("body").isNotNull()).select(*keep, F.posexplode(_selected_routes("body")).alias("option_pos", "o"))
    return options.select(*keep, "option_pos", "o.route_id", "o.route")


def option_counts(pages: DataFrame, keep: tuple[str, ...] = ("cycle_id",)) -> DataFrame:
    """Options matched per page and those left after dropping the placeholder."""
    opts = route_options("body")
    return pages.where(F.col("body").isNotNull()).select(
        *keep,
        F.size(opts).cast("bigint").alias("options"),
        F.size(F.filter(opts, lambda o: o["route_id"] != PLACEHOLDER_ROUTE_ID)).cast("bigint").alias("kept"),
    )


def is_real_report() -> Column:
    """A fetched chart that is a report: no fetch error, no empty marker."""
    return F.col("error").isNull() & ~F.col("body").contains(EMPTY_REPORT_MARKER)


def real_reports(charts: DataFrame) -> DataFrame:
    return charts.where(is_real_report())


def chart_points(
    charts: DataFrame,
    keep: tuple[str, ...] = ("cycle_id", "server", "route_id", "route", "collected_at"),
    drop_zero: bool = True,
) -> DataFrame:
    """Response-label counts of real reports, as the collector reads them.

    Labels are HTML-unescaped (before any code extraction, so ``&#231;`` is
    never read as code 231); ``y: 12.5`` reads 12 and negatives never match;
    ``point_pos`` is the 0-based order among all matches of the body.
    """
    pts = real_reports(charts).select(
        *keep, F.posexplode(_pairs(F.col("body"), POINT_PATTERN, "label", "y")).alias("point_pos", "p")
    )
    out = pts.select(
        *keep,
        "point_pos",
        html_unescape(F.col("p.label")).alias("sip_label"),
        F.col("p.y").try_cast("bigint").alias("calls"),
    )
    return out.where(F.col("calls") != 0) if drop_zero else out


def chart_points_raw(
    charts: DataFrame, keep: tuple[str, ...] = ("cycle_id", "server", "route_id", "collected_at")
) -> DataFrame:
    """Points under the browser collector's rules: every non-NULL body, exact
    spacing, zero counts kept, labels as written; the route name decoded and
    trimmed."""
    pts = charts.where(F.col("body").isNotNull()).select(
        *keep,
        F.col("route").alias("_route"),
        F.posexplode(_pairs(F.col("body"), RAW_POINT_PATTERN, "label", "y")).alias("point_pos", "p"),
    )
    return pts.select(
        *keep,
        trimmed(html_unescape(F.col("_route"))).alias("route"),
        "point_pos",
        F.col("p.label").alias("sip_label"),
        F.col("p.y").try_cast("bigint").alias("calls"),
    )


def quoted_csv_text(c: Column) -> Column:
    """``"text"`` with inner quotes doubled."""
    return F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
