"""Text formats used by reports, request parameters, file stamps and CSV."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Subject line of the route alert e-mail, as the monitor sends it.
ALERT_SUBJECT_PREFIX = "Monitor SIP - "
ALERT_SUBJECT_SUFFIX = " - ASR abaixo de "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_fixed(x: Column | str, decimals: int) -> Column:
    """A double with exactly ``decimals`` places, correctly rounded.

    ``format_number`` rounds the exact binary value, as Python's ``%.Nf``
    does, so 6.25 gives 6.2.  It inserts thousands commas, which ratios and
    shares (at most 100) never reach.
    """
    return F.format_number(_col(x), decimals)


def format_percent(x: Column | str, decimals: int) -> Column:
    return F.concat(format_fixed(x, decimals), F.lit("%"))


def alert_subject(server: Column | str, threshold: float = 5.0) -> Column:
    """``Monitor SIP - <server> - ASR abaixo de <threshold>%``."""
    t = int(threshold) if float(threshold).is_integer() else threshold
    return F.concat(
        F.lit(ALERT_SUBJECT_PREFIX), _col(server), F.lit(f"{ALERT_SUBJECT_SUFFIX}{t}%")
    )


def _pad(c: Column, n: int) -> Column:
    return F.lpad(c.cast("string"), n, "0")


_TOKENS = {
    "yyyy": lambda t: _pad(F.year(t), 4),
    "MM": lambda t: _pad(F.month(t), 2),
    "dd": lambda t: _pad(F.dayofmonth(t), 2),
    "HH": lambda t: _pad(F.hour(t), 2),
    "mm": lambda t: _pad(F.minute(t), 2),
    "ss": lambda t: _pad(F.second(t), 2),
}


def format_wallclock(ts: Column | str, pattern: str) -> Column:
    """Format a ``timestamp_ntz`` from its fields, with no time-zone step.

    ``pattern`` uses ``yyyy MM dd HH mm ss``; other characters are literal.
    ``date_format`` would pass through the session zone, which can move
    wall-clock times that fall in a daylight-saving gap.
    """
    t = _col(ts)
    parts: list[Column] = []
    i = 0
    literal = ""
    while i < len(pattern):
        for tok in ("yyyy", "MM", "dd", "HH", "mm", "ss"):
            if pattern.startswith(tok, i):
                if literal:
                    parts.append(F.lit(literal))
                    literal = ""
                parts.append(_TOKENS[tok](t))
                i += len(tok)
                break
        else:
            literal += pattern[i]
            i += 1
    if literal:
        parts.append(F.lit(literal))
    return F.concat(*parts)


def python_timestamp_text(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` plus ``.ffffff`` only when microseconds are non-zero."""
    t = _col(ts)
    micros = (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("bigint") % 1_000_000
    base = format_wallclock(t, "yyyy-MM-dd HH:mm:ss")
    return F.when(t.isNull(), None).otherwise(
        F.when(micros == 0, base).otherwise(F.concat(base, F.lit("."), _pad(micros, 6)))
    )


def csv_field(value: Column | str) -> Column:
    """One field in the default CSV dialect: quoted only when it holds a comma,
    quote, CR or LF, with inner quotes doubled; NULL is the empty field."""
    v = _col(value).cast("string")
    quoted = F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(v.isNull(), F.lit("")).when(v.rlike('[,"\r\n]'), quoted).otherwise(v)


def csv_line(*fields: Column) -> Column:
    """Join already-formatted fields with commas (no line end)."""
    return F.concat_ws(",", *[csv_field(f) for f in fields])
