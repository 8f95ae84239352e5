"""Whitespace normalisation and HTML character references."""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Every character Python's ``str.isspace`` accepts: ASCII tab to carriage
# return, the four information separators U+001C to U+001F, space, U+0085,
# no-break space and the Unicode space separators.  Spark's own ``\s`` misses
# most of them.  Written in Java regex syntax.
WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"
)


def squish(c: Column | str) -> Column:
    """Collapse every run of whitespace to one space and trim both ends."""
    c = F.col(c) if isinstance(c, str) else c
    collapsed = F.regexp_replace(c, WHITESPACE_CLASS + "+", " ")
    return F.regexp_replace(collapsed, "^ | $", "")


def squish_all(cells: Column | str) -> Column:
    """``squish`` applied to every element of an array of strings."""
    cells = F.col(cells) if isinstance(cells, str) else cells
    return F.transform(cells, squish)


@F.pandas_udf(T.StringType())
def _unescape_batch(s: pd.Series) -> pd.Series:
    return s.map(html.unescape, na_action="ignore")


def html_unescape(c: Column | str) -> Column:
    """Decode HTML5 character references (named, decimal and hexadecimal) once.

    Spark has no built-in for the HTML5 reference table, so decoding runs as
    an Arrow-batched pandas UDF.  Only values containing ``&`` are sent to
    Python; everything else stays on the JVM side unchanged.
    """
    c = F.col(c) if isinstance(c, str) else c
    needs = F.when(c.contains("&"), c)
    return F.coalesce(_unescape_batch(needs), c)


def html_escape(c: Column | str) -> Column:
    """Escape ``& < > " '`` for safe inclusion in HTML text."""
    c = F.col(c) if isinstance(c, str) else c
    out = F.replace(c, F.lit("&"), F.lit("&amp;"))
    for raw, ent in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        out = F.replace(out, F.lit(raw), F.lit(ent))
    return out
