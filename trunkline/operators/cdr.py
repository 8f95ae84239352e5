"""Call detail records: request filters and the export line format."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trunkline.functions.formatting import csv_line, python_timestamp_text

CDR_COLUMNS = ("call_id", "call_ts", "device_id", "caller", "callee", "disposition", "duration_s", "props")


def request_bounds(date_ini: str, date_end: str, time_ini: str = "", time_end: str = "") -> tuple[dt.datetime, dt.datetime]:
    """``[lo, hi)`` of an export request.

    The range is one continuous span from the start date and time to the end
    date and time, whose last second is included.  A blank start time means
    00:00:00; a blank end time means the whole end day.
    """
    def parse(day: str, clock: str) -> dt.datetime:
        parts = [int(x) for x in clock.split(":")] if clock else [0]
        parts += [0] * (3 - len(parts))
        return dt.datetime.fromisoformat(day).replace(hour=parts[0], minute=parts[1], second=parts[2])

    lo = parse(date_ini, time_ini.strip())
    if time_end.strip():
        hi = parse(date_end, time_end.strip()) + dt.timedelta(seconds=1)
    else:
        hi = dt.datetime.fromisoformat(date_end) + dt.timedelta(days=1)
    return lo, hi


def in_range(ts: Column, lo: dt.datetime, hi: dt.datetime) -> Column:
    lo_c = F.lit(lo.isoformat(sep=" ")).cast("timestamp_ntz")
    hi_c = F.lit(hi.isoformat(sep=" ")).cast("timestamp_ntz")
    return (ts >= lo_c) & (ts < hi_c)


def range_filter(cdr: DataFrame, date_ini: str, date_end: str, time_ini: str = "", time_end: str = "",
                 ts: str = "call_ts") -> DataFrame:
    """Calls within the request's range; a literal range that reaches the
    Parquet scan as pushed filters."""
    lo, hi = request_bounds(date_ini, date_end, time_ini, time_end)
    return cdr.where(in_range(F.col(ts), lo, hi))


def device_filter(cdr: DataFrame, device_id: int | None, column: str = "device_id") -> DataFrame:
    """Calls of one device; ``None`` or ``0`` means every device."""
    if not device_id:
        return cdr
    return cdr.where(F.col(column) == F.lit(int(device_id)))


def with_csv_line(cdr: DataFrame) -> DataFrame:
    """Add ``line``: the record in Python's default CSV dialect (minimal
    quoting, doubled quotes, NULL as empty, timestamps as ``str(datetime)``)."""
    fields = []
    for c in CDR_COLUMNS:
        if c == "call_ts":
            fields.append(python_timestamp_text(c))
        else:
            fields.append(F.col(c).cast("string"))
    return cdr.withColumn("line", csv_line(*fields))


def peak_concurrency(calls: DataFrame) -> DataFrame:
    """``device_id, day, peak_calls, peak_at`` from ``calls(device_id, call_ts, duration_s)``.

    A call is in progress from its start up to, not including, its end, and
    counts on every day it touches.  Starts and ends are netted per moment
    before they are summed up in time order, within one device's day.
    """
    end = F.col("call_ts") + F.make_dt_interval(secs=F.col("duration_s"))
    midnight = F.explode(F.sequence(F.to_date("call_ts"), F.to_date(F.col("end") - F.expr("INTERVAL 0.000001 SECOND"))))
    days = (
        calls.where(F.col("device_id").isNotNull() & (F.col("duration_s") > 0))
        .select("device_id", "call_ts", end.alias("end"))
        .select("device_id", "call_ts", "end", midnight.alias("day"))
    )
    start = F.greatest("call_ts", F.col("day").cast("timestamp_ntz"))
    moments = days.select(
        "device_id", "day", F.inline(F.array(
            F.struct(start.alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"))
        ))
    ).where(F.to_date("at") == F.col("day"))
    changes = moments.groupBy("device_id", "day", "at").agg(F.sum("change").alias("change"))
    running = F.sum("change").over(Window.partitionBy("device_id", "day").orderBy("at"))
    peak = F.min(F.struct((-F.col("calls")).alias("calls"), "at")).alias("peak")  # most calls, then earliest
    return changes.withColumn("calls", running).groupBy("device_id", "day").agg(peak).select(
        "device_id", "day", (-F.col("peak.calls")).alias("peak_calls"), F.col("peak.at").alias("peak_at")
    )


CSV_HEADER = ",".join(CDR_COLUMNS)
