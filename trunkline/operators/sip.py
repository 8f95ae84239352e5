"""Route-quality analytics over SIP response counts.

Input rows are observations ``(…keys, sip_label, calls)`` where ``calls`` is
already a count.  Grouping keys are passed in, so the same steps serve the
whole-collection monitor (server, route), the daily table (day, server,
route), fixed windows and collection cycles.

Plan shape: zero counts are dropped at the scan, codes are extracted in the
same stage, then one partial/final aggregate per (keys, code) and a second,
much smaller one per keys.  Hot routes are absorbed by the map-side partial
aggregate; nothing holds more than one route's distinct codes (at most 1000)
in a single group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trunkline.functions.formatting import format_fixed, format_percent
from trunkline.functions.sip import ANSWERED_CODE, asr, extract_sip_code, share_pct

ROUTE_KEYS = ("server", "route")
DEFAULT_THRESHOLD = 5.0


def drop_zero_counts(obs: DataFrame, calls: str = "calls") -> DataFrame:
    """Remove observations with a zero count; routes with only zeros vanish."""
    return obs.where(F.col(calls) != 0)


def with_sip_code(obs: DataFrame, label: str = "sip_label") -> DataFrame:
    return obs.withColumn("sip_code", extract_sip_code(label))


def code_calls(
    obs: DataFrame,
    keys: Sequence[str] = ROUTE_KEYS,
    label: str = "sip_label",
    calls: str = "calls",
) -> DataFrame:
    """Calls per keys and response code; labels without a code form a NULL group.

    Labels sharing a code merge (``486 Busy Here``, ``SIP 486`` and ``486``).
    """
    coded = with_sip_code(drop_zero_counts(obs, calls), label)
    return coded.groupBy(*keys, "sip_code").agg(F.sum(calls).alias("calls"))


def _answered(code: Column, calls: Column) -> Column:
    return F.coalesce(F.sum(F.when(code == ANSWERED_CODE, calls)), F.lit(0).cast("bigint"))


def mix_text(codes: Column, total: Column) -> Column:
    """``code: share%`` items, largest share first then code, joined by `` | ``.

    ``codes`` is an array of ``struct(sip_code, calls)``; shares are taken of
    ``total`` and printed with one decimal.  An empty array gives ``''``.
    """
    keyed = F.transform(
        codes,
        lambda x: F.struct(
            F.negative(share_pct(x["calls"], total)).alias("neg_share"),
            x["sip_code"].alias("sip_code"),
        ),
    )
    items = F.transform(
        F.array_sort(keyed),
        lambda s: F.concat(s["sip_code"], F.lit(": "), format_percent(F.negative(s["neg_share"]), 1)),
    )
    return F.array_join(items, " | ")


def route_stats(
    obs: DataFrame,
    keys: Sequence[str] = ROUTE_KEYS,
    label: str = "sip_label",
    calls: str = "calls",
    with_mix: bool = True,
) -> DataFrame:
    """Per keys: ``total`` (all calls, coded or not), ``answered`` (code exactly
    200), ``asr`` and, when asked, the ``sip_mix`` text.

    Without the mix a single aggregate suffices; with it the per-code
    aggregate is stacked under the per-route one (no self-join).
    """
    if not with_mix:
        coded = with_sip_code(drop_zero_counts(obs, calls), label)
        g = coded.groupBy(*keys).agg(
            F.sum(calls).alias("total"), _answered(F.col("sip_code"), F.col(calls)).alias("answered")
        )
        return g.withColumn("asr", asr("answered", "total"))
    per_code = code_calls(obs, keys, label, calls)
    g = per_code.groupBy(*keys).agg(
        F.sum("calls").alias("total"),
        _answered(F.col("sip_code"), F.col("calls")).alias("answered"),
        F.collect_list(
            F.when(F.col("sip_code").isNotNull(), F.struct("sip_code", "calls"))
        ).alias("_codes"),
    )
    return (
        g.withColumn("asr", asr("answered", "total"))
        .withColumn("sip_mix", mix_text(F.col("_codes"), F.col("total")))
        .drop("_codes")
    )


def low_asr(stats: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Routes strictly under the threshold, with no minimum volume."""
    return stats.where(F.col("asr") < F.lit(float(threshold)))


def rank_flagged(
    flagged: DataFrame, partition: Sequence[str] = ("server",), name: str = "position"
) -> DataFrame:
    """Number flagged routes for the report: highest ASR first, worst last;
    ties by route."""
    w = Window.partitionBy(*partition).orderBy(F.col("asr").desc(), F.col("route").asc())
    return flagged.withColumn(name, F.row_number().over(w))


def code_shares(
    obs: DataFrame, keys: Sequence[str] = ROUTE_KEYS, label: str = "sip_label", calls: str = "calls"
) -> DataFrame:
    """Per keys and non-NULL code: ``calls``, the route ``total`` (uncoded
    labels included) and ``share_pct``."""
    per_code = code_calls(obs, keys, label, calls)
    w = Window.partitionBy(*keys)
    return (
        per_code.withColumn("total", F.sum("calls").over(w))
        .where(F.col("sip_code").isNotNull())
        .withColumn("share_pct", share_pct("calls", "total"))
    )


def rank_codes(shares: DataFrame, keys: Sequence[str] = ROUTE_KEYS) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(F.col("share_pct").desc(), F.col("sip_code").asc())
    return shares.withColumn("code_rank", F.row_number().over(w))


def monitor(
    obs: DataFrame,
    keys: Sequence[str] = ROUTE_KEYS,
    threshold: float = DEFAULT_THRESHOLD,
    rank_within: Sequence[str] | None = None,
    label: str = "sip_label",
    calls: str = "calls",
) -> DataFrame:
    """Flagged routes with total, answered, ASR, code mix and report position.

    ``rank_within`` defaults to every key except ``route`` (the server, plus
    the period when there is one).
    """
    if rank_within is None:
        rank_within = [k for k in keys if k != "route"]
    stats = route_stats(obs, keys, label, calls, with_mix=True)
    return rank_flagged(low_asr(stats, threshold), rank_within)


def recovery_times(obs: DataFrame, minutes: int = 20, lasting: int = 3, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Outages per server and route, and when the route had recovered.

    An outage is a run of periods of ``minutes`` under the threshold, without a
    gap.  Recovery begins with the first later period that starts ``lasting``
    periods in a row above the route's ASR over all its calls.  Each period looks
    ahead once to the next recovery, so outages are not matched with periods.
    """
    period = F.window("ts", f"{minutes} minutes").start
    stats = route_stats(obs.withColumn("period", period), (*ROUTE_KEYS, "period"), with_mix=False)
    route = Window.partitionBy(*ROUTE_KEYS)
    in_order = route.orderBy("period")
    later = in_order.rowsBetween(1, Window.unboundedFollowing)
    step = F.make_dt_interval(mins=F.lit(minutes))
    above = F.col("asr") > F.col("usual_asr")
    lasts = above
    for n in range(1, lasting):
        lasts &= F.lead(above, n).over(in_order)
        lasts &= F.lead("period", n).over(in_order) == F.col("period") + step * n
    rated = stats.withColumn("usual_asr", asr(F.sum("answered").over(route), F.sum("total").over(route)))
    known = rated.withColumn("_back", F.when(lasts, F.col("period"))).withColumn("recovered_at", F.min("_back").over(later))
    down = known.where(F.col("asr") < threshold)
    opens = F.coalesce(F.col("period") != F.lag("period").over(in_order) + step, F.lit(True))
    outages = down.withColumn("_opens", opens).withColumn("_run", F.count_if("_opens").over(in_order))
    last = F.max_by("recovered_at", "period")
    found = outages.groupBy(*ROUTE_KEYS, "_run").agg(
        F.min("period").alias("outage_start"), (F.max("period") + step).alias("outage_end"),
        F.first("usual_asr").alias("usual_asr"), last.alias("recovered_at"),
    )
    waited = F.timestamp_diff("MINUTE", "outage_end", "recovered_at")
    return found.drop("_run").withColumn("recovery_minutes", waited)


def report_text_columns(stats: DataFrame) -> DataFrame:
    """ASR with two decimals and ``%``; counts as plain integers."""
    return stats.select(
        *[c for c in stats.columns if c not in ("total", "answered", "asr", "sip_mix")],
        format_percent("asr", 2).alias("asr_text"),
        F.col("total").cast("string").alias("total_text"),
        F.col("answered").cast("string").alias("answered_text"),
    )


__all__ = [
    "ROUTE_KEYS",
    "code_calls",
    "code_shares",
    "drop_zero_counts",
    "format_fixed",
    "low_asr",
    "mix_text",
    "monitor",
    "rank_codes",
    "rank_flagged",
    "report_text_columns",
    "route_stats",
    "with_sip_code",
]
