"""Collection periods: trailing look-backs, previous days and fixed windows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_minute(t: Column) -> Column:
    # Rebuilt from fields so a timestamp_ntz never passes through a zone.
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), F.lit(0)
    )


def trailing_period(as_of: Column | str, minutes: int = 20) -> tuple[Column, Column]:
    """``[end - minutes, end)`` where ``end`` is ``as_of`` cut to the minute."""
    end = _floor_minute(_col(as_of))
    return end - F.expr(f"INTERVAL {int(minutes)} MINUTES"), end


def previous_day_period(as_of: Column | str) -> tuple[Column, Column]:
    """The whole calendar day before ``as_of``: ``[day 00:00, next day 00:00)``."""
    day = F.to_date(_col(as_of))
    return F.date_sub(day, 1).cast("timestamp_ntz"), day.cast("timestamp_ntz")


def window_start(ts: Column | str, minutes: int = 20) -> Column:
    """Start of the tumbling window of ``ts``; windows start on multiples of
    ``minutes`` after midnight (``minutes`` must divide a day)."""
    return F.window(_col(ts), f"{int(minutes)} minutes").start
