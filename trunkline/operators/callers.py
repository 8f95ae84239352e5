"""What single callers do: redial, overlap themselves, reach many numbers.

A busy caller may hold a large part of all calls, so calls are grouped by
caller and day or by caller and callee before anything is put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def redial_sessions(calls: DataFrame, gap: str = "15 MINUTES") -> DataFrame:
    """Sessions of at least two calls from one caller to one callee.

    A call opens a new session when it starts ``gap`` or more after the one
    before it.  ``failed_before`` counts the calls before the first answered one.
    """
    pair = Window.partitionBy("caller", "callee").orderBy("call_ts")
    opens = F.col("call_ts") - F.lag("call_ts").over(pair) >= F.expr(f"INTERVAL {gap}")
    numbered = calls.where(F.col("callee").isNotNull()).select(
        "caller", "callee", "call_ts", (F.upper("disposition") == "ANSWERED").alias("answered"), opens.alias("opens")
    ).withColumn("session", F.count_if("opens").over(pair))
    session = Window.partitionBy("caller", "callee", "session")
    first_answer = F.min(F.when(F.col("answered"), F.col("call_ts"))).over(session)
    return numbered.withColumn("answered_at", first_answer).groupBy("caller", "callee", "session").agg(
        F.min("call_ts").alias("session_start"),
        F.max("call_ts").alias("last_attempt"),
        F.count(F.lit(1)).alias("attempts"),
        F.first("answered_at").alias("answered_at"),
        F.count_if(F.col("answered_at").isNull() | (F.col("call_ts") < F.col("answered_at"))).alias("failed_before"),
    ).where("attempts >= 2").drop("session")


def caller_overlaps(calls: DataFrame) -> DataFrame:
    """Callers that were in two or more calls at once.

    Starts and ends are summed up in time order instead of comparing calls in
    pairs: a call overlaps all that are in progress when it starts.  A call
    takes part in every day it touches, and its pairs count where it starts.
    """
    end = F.col("call_ts") + F.make_dt_interval(secs=F.col("duration_s"))
    touched = F.sequence(F.to_date("call_ts"), F.to_date(F.col("end") - F.expr("INTERVAL 0.000001 SECOND")))
    days = calls.where("duration_s > 0").select("caller", "call_ts", end.alias("end")).select("*", F.explode(touched).alias("day"))
    midnight = F.col("day").cast("timestamp_ntz")
    moment = lambda at, change, starts: F.struct(at.alias("at"), F.lit(change).alias("change"), starts.cast("bigint").alias("starts"))
    moments = days.select("caller", "day", F.inline(F.array(
        moment(F.greatest("call_ts", midnight), 1, F.col("call_ts") >= midnight), moment(F.col("end"), -1, F.lit(0)),
    ))).where(F.to_date("at") == F.col("day"))
    netted = moments.groupBy("caller", "day", "at").agg(F.sum("change").alias("change"), F.sum("starts").alias("starts"))
    day = Window.partitionBy("caller", "day").orderBy("at")
    next_midnight = F.date_add("day", 1).cast("timestamp_ntz")
    spans = netted.select(
        "caller", "at", "starts", F.sum("change").over(day).alias("busy"), F.coalesce(F.lead("at").over(day), next_midnight).alias("until")
    )
    at_once = F.col("busy") >= 2
    return spans.groupBy("caller").agg(
        # New calls meet those already in progress, and one another.
        F.sum(F.expr("starts * (busy - starts) + starts * (starts - 1) div 2")).alias("overlapping_pairs"),
        (F.sum(F.when(at_once, F.timestamp_diff("MICROSECOND", "at", "until"))) / 1e6).alias("overlap_s"),
        F.min(F.when(at_once, F.col("at"))).alias("first_at"),
    ).where("overlapping_pairs > 0")


def trailing_callees(calls: DataFrame, days: int = 7) -> DataFrame:
    """Different callees and all calls of each caller in the ``days`` up to each day with a call.

    A callee counts from a day on which it was called until the window has
    passed, or until it is called again.  Summing up these changes day by day
    gives exact numbers without listing a call under every window it is in.
    """
    daily = calls.groupBy("caller", F.to_date("call_ts").alias("day"), "callee").agg(F.count(F.lit(1)).alias("calls"))
    again = F.lead("day").over(Window.partitionBy("caller", "callee").orderBy("day"))
    change = lambda day, callees, calls, seen: F.struct(
        day.alias("day"), callees.cast("bigint").alias("callees"), calls.alias("calls"), F.lit(seen).alias("seen")
    )
    known, gone = F.col("callee").isNotNull().cast("int"), F.date_add("day", days)
    changes = daily.withColumn("again", again).select("caller", F.inline(F.array(
        change(F.col("day"), known, F.col("calls"), True),
        change(gone, F.lit(0), -F.col("calls"), False),
        change(F.least(gone, "again"), -known, F.lit(0).cast("bigint"), False),
    )))
    per_day = changes.groupBy("caller", "day").agg(*(F.sum(c).alias(c) for c in ("callees", "calls")), F.max("seen").alias("seen"))
    until = Window.partitionBy("caller").orderBy("day")
    running = [F.sum(c).over(until).alias(c) for c in ("callees", "calls")]
    return per_day.select("caller", "day", *running, "seen").where("seen").drop("seen")
