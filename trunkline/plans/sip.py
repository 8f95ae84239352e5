"""Route-quality jobs over collected SIP response counts (``sip_counts``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trunkline.functions.formatting import alert_subject as subject_expr
from trunkline.functions.sip import extract_sip_code as code_expr
from trunkline.operators import sip as ops
from trunkline.session import read_table

THRESHOLD = 5.0


def _counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sip_counts")


def sip_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes under 5% ASR over all collected counts, with totals, answered
    calls, code mix and their position in the server's report."""
    flagged = ops.monitor(_counts(spark, tables_dir), threshold=THRESHOLD)
    return flagged.select("server", "route", "total", "answered", "asr", "sip_mix", "position")


def sip_monitor_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily route-quality table: every route with data on a day, flagged or not."""
    obs = _counts(spark, tables_dir).withColumn("day", F.to_date("ts"))
    stats = ops.route_stats(obs, keys=("day", "server", "route"))
    return stats.select(
        "day", "server", "route", "total", "answered", "asr",
        (F.col("asr") < F.lit(THRESHOLD)).alias("flagged"), "sip_mix",
    )


def route_asr_by_window(spark: SparkSession, tables_dir: str, minutes: int = 20) -> DataFrame:
    """ASR of every route in every fixed 20-minute period, flagged or not."""
    obs = _counts(spark, tables_dir).withColumn(
        "window_start", F.window("ts", f"{minutes} minutes").start
    )
    stats = ops.route_stats(obs, keys=("window_start", "server", "route"), with_mix=False)
    return stats.select("window_start", "server", "route", "total", "answered", "asr")


def route_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total calls, answered calls and ASR per server and route."""
    stats = ops.route_stats(_counts(spark, tables_dir), with_mix=False)
    return stats.select("server", "route", "total", "answered", "asr")


def low_asr_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes strictly under the 5% threshold, no minimum volume."""
    stats = ops.route_stats(_counts(spark, tables_dir), with_mix=False)
    return ops.low_asr(stats, THRESHOLD).select("server", "route", "total", "answered", "asr")


def route_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total calls per route, labels without a code included."""
    return ops.route_stats(_counts(spark, tables_dir), with_mix=False).select("server", "route", "total")


def route_answered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls answered with code exactly 200 per route (other 2xx do not count)."""
    return ops.route_stats(_counts(spark, tables_dir), with_mix=False).select("server", "route", "answered")


def route_asr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer-seizure ratio per route, in percent."""
    return ops.route_stats(_counts(spark, tables_dir), with_mix=False).select("server", "route", "asr")


def rank_flagged_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report order of each server's flagged routes: highest ASR first."""
    stats = ops.route_stats(_counts(spark, tables_dir), with_mix=False)
    ranked = ops.rank_flagged(ops.low_asr(stats, THRESHOLD))
    return ranked.select("server", "route", "asr", "position")


def sip_code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls per route and three-digit code; uncoded labels give no row."""
    per_code = ops.code_calls(_counts(spark, tables_dir))
    return per_code.where(F.col("sip_code").isNotNull()).select("server", "route", "sip_code", "calls")


def code_counts_with_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls per route and code next to the route's total calls."""
    shares = ops.code_shares(_counts(spark, tables_dir))
    return shares.select("server", "route", "sip_code", "calls", "total")


def sip_code_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each code's percentage of its route's calls (uncoded calls in the total)."""
    shares = ops.code_shares(_counts(spark, tables_dir))
    return shares.select("server", "route", "sip_code", "calls", "share_pct")


def rank_route_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each route's codes ranked by share, largest first, ties by code."""
    ranked = ops.rank_codes(ops.code_shares(_counts(spark, tables_dir)))
    return ranked.select("server", "route", "sip_code", "share_pct", "code_rank")


def flagged_route_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code shares of each flagged route; a flagged route with no coded
    calls keeps one row with NULL code."""
    obs = _counts(spark, tables_dir)
    flagged = ops.low_asr(ops.route_stats(obs, with_mix=False), THRESHOLD).select("server", "route")
    shares = ops.code_shares(obs).select("server", "route", "sip_code", "calls", "share_pct")
    return flagged.join(shares, ["server", "route"], "left")


def sip_mix_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The response-code mix text of every route."""
    return ops.route_stats(_counts(spark, tables_dir)).select("server", "route", "sip_mix")


def format_percent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report text of every route: ASR with two decimals and ``%``, counts as digits."""
    stats = ops.route_stats(_counts(spark, tables_dir), with_mix=False)
    return ops.report_text_columns(stats).select(
        "server", "route", "asr_text", "total_text", "answered_text"
    )


def route_degradation_streak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive 20-minute periods in which a route is under 5% ASR,
    to tell outages from blips.  A period without calls ends a run."""
    counts = _counts(spark, tables_dir)
    period = F.window("ts", "20 minutes").start
    stats = ops.route_stats(
        counts.withColumn("period", period), keys=("server", "route", "period"), with_mix=False
    )
    # Consecutive bad periods have the same distance between their number and their place.
    place = F.row_number().over(Window.partitionBy("server", "route").orderBy("period"))
    number = F.timestamp_diff("MINUTE", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("period")) / 20
    return ops.low_asr(stats).withColumn("_run", number - place).groupBy("server", "route", "_run").agg(
        F.min("period").alias("streak_start"),
        (F.max("period") + F.expr("INTERVAL 20 MINUTES")).alias("streak_end"),
        F.count(F.lit(1)).alias("periods"),
        F.sum("total").alias("total"),
    ).drop("_run")


def route_recovery_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long after each outage a route is back above its usual ASR and stays
    there for an hour, to judge carriers."""
    return ops.recovery_times(read_table(spark, tables_dir, "sip_watch"))


def sip_period_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls per calendar day, server, route and exact label, zeros included."""
    obs = _counts(spark, tables_dir)
    return (
        obs.groupBy(F.to_date("ts").alias("day"), "server", "route", "sip_label")
        .agg(F.sum("calls").alias("calls"))
    )


def drop_zero_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations with a non-zero count, as stored."""
    return ops.drop_zero_counts(_counts(spark, tables_dir))


def extract_sip_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three-digit code of every observation's label, or NULL."""
    obs = _counts(spark, tables_dir)
    return obs.select("obs_id", "sip_label", code_expr("sip_label").alias("sip_code"))


def alert_subject(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert subject line of every configured server."""
    servers = read_table(spark, tables_dir, "sip_servers")
    return servers.select("server", subject_expr("server", THRESHOLD).alias("subject"))


# ---------------------------------------------------------------------------
# Equivalent DuckDB statements for the jobs above.

_CODED_COUNTS_CTE = """
obs AS (
  SELECT server, route, calls, nullif(regexp_extract(sip_label, '[0-9]{3}'), '') AS sip_code
  FROM sip_counts WHERE calls <> 0),
codes AS (
  SELECT server, route, sip_code, CAST(sum(calls) AS BIGINT) AS calls
  FROM obs GROUP BY server, route, sip_code),
routes AS (
  SELECT server, route, CAST(sum(calls) AS BIGINT) AS total,
         CAST(coalesce(sum(calls) FILTER (WHERE sip_code = '200'), 0) AS BIGINT) AS answered
  FROM codes GROUP BY server, route),
stats AS (SELECT server, route, total, answered, answered / total * 100 AS asr FROM routes),
shares AS (
  SELECT c.server, c.route, c.sip_code, c.calls, r.total, c.calls / r.total * 100 AS share_pct
  FROM codes c JOIN routes r USING (server, route) WHERE c.sip_code IS NOT NULL),
mix AS (
  SELECT server, route,
         string_agg(sip_code || ': ' || printf('%.1f', share_pct) || '%', ' | '
                    ORDER BY share_pct DESC, sip_code) AS sip_mix
  FROM shares GROUP BY server, route)
"""

RECOVERY_TIMES_SQL = """
WITH periods AS (
  SELECT server, route, time_bucket(INTERVAL 20 MINUTE, ts) AS p, sum(calls) AS total,
         coalesce(sum(calls) FILTER (WHERE regexp_extract(sip_label, '[0-9]{3}') = '200'), 0) AS answered
  FROM sip_watch WHERE calls <> 0 GROUP BY ALL),
usual AS (SELECT server, route, sum(answered) / sum(total) * 100 AS usual_asr FROM periods GROUP BY ALL),
rated AS (SELECT *, answered / total * 100 AS asr FROM periods JOIN usual USING (server, route)),
back AS (
  SELECT a.server, a.route, a.p FROM rated a JOIN rated b USING (server, route) JOIN rated c USING (server, route)
  WHERE b.p = a.p + INTERVAL 20 MINUTE AND c.p = a.p + INTERVAL 40 MINUTE
    AND a.asr > a.usual_asr AND b.asr > b.usual_asr AND c.asr > c.usual_asr),
low AS (
  SELECT *, epoch(p) // 1200 - row_number() OVER (PARTITION BY server, route ORDER BY p) AS run FROM rated WHERE asr < 5),
outages AS (
  SELECT server, route, usual_asr, min(p) AS outage_start, max(p) + INTERVAL 20 MINUTE AS outage_end
  FROM low GROUP BY server, route, usual_asr, run),
recovered AS (
  SELECT o.*, min(b.p) AS recovered_at
  FROM outages o LEFT JOIN back b ON b.server = o.server AND b.route = o.route AND b.p >= outage_end
  GROUP BY ALL)
SELECT server, route, outage_start, outage_end, usual_asr, recovered_at,
       date_diff('minute', outage_end, recovered_at) AS recovery_minutes
FROM recovered
"""
FLAGGED_ROUTES_SQL = f"""
WITH {_CODED_COUNTS_CTE}
SELECT s.server, s.route, s.total, s.answered, s.asr, coalesce(m.sip_mix, '') AS sip_mix,
       CAST(row_number() OVER (PARTITION BY s.server ORDER BY s.asr DESC, s.route) AS INTEGER)
         AS "position"
FROM stats s LEFT JOIN mix m USING (server, route)
WHERE s.asr < 5
"""

ROUTE_SUMMARY_SQL = f"WITH {_CODED_COUNTS_CTE} SELECT server, route, total, answered, asr FROM stats"
LOW_ASR_ROUTES_SQL = ROUTE_SUMMARY_SQL + " WHERE asr < 5"
ROUTE_TOTALS_SQL = f"WITH {_CODED_COUNTS_CTE} SELECT server, route, total FROM stats"
ROUTE_ANSWERED_SQL = f"WITH {_CODED_COUNTS_CTE} SELECT server, route, answered FROM stats"
ROUTE_ASR_SQL = f"WITH {_CODED_COUNTS_CTE} SELECT server, route, asr FROM stats"

RANKED_FLAGGED_ROUTES_SQL = f"""
WITH {_CODED_COUNTS_CTE}
SELECT server, route, asr,
       CAST(row_number() OVER (PARTITION BY server ORDER BY asr DESC, route) AS INTEGER)
         AS "position"
FROM stats WHERE asr < 5
"""

CODE_COUNTS_SQL = f"WITH {_CODED_COUNTS_CTE} SELECT server, route, sip_code, calls FROM shares"
CODE_COUNTS_WITH_TOTAL_SQL = (
    f"WITH {_CODED_COUNTS_CTE} SELECT server, route, sip_code, calls, total FROM shares"
)
CODE_SHARE_SQL = f"WITH {_CODED_COUNTS_CTE} SELECT server, route, sip_code, calls, share_pct FROM shares"
RANKED_CODES_SQL = f"""
WITH {_CODED_COUNTS_CTE}
SELECT server, route, sip_code, share_pct,
       CAST(row_number() OVER (PARTITION BY server, route ORDER BY share_pct DESC, sip_code)
            AS INTEGER) AS code_rank
FROM shares
"""
FLAGGED_ROUTE_CODES_SQL = f"""
WITH {_CODED_COUNTS_CTE}
SELECT s.server, s.route, h.sip_code, h.calls, h.share_pct
FROM stats s LEFT JOIN shares h USING (server, route)
WHERE s.asr < 5
"""
MIX_TEXT_SQL = f"""
WITH {_CODED_COUNTS_CTE}
SELECT s.server, s.route, coalesce(m.sip_mix, '') AS sip_mix
FROM stats s LEFT JOIN mix m USING (server, route)
"""
PERCENT_TEXT_SQL = f"""
WITH {_CODED_COUNTS_CTE}
SELECT server, route, printf('%.2f', asr) || '%' AS asr_text,
       CAST(total AS VARCHAR) AS total_text, CAST(answered AS VARCHAR) AS answered_text
FROM stats
"""
DAILY_ROUTE_QUALITY_SQL = """
WITH obs AS (
  SELECT CAST(ts AS DATE) AS day, server, route, calls,
         nullif(regexp_extract(sip_label, '[0-9]{3}'), '') AS sip_code
  FROM sip_counts WHERE calls <> 0),
codes AS (SELECT day, server, route, sip_code, CAST(sum(calls) AS BIGINT) AS calls
          FROM obs GROUP BY day, server, route, sip_code),
routes AS (SELECT day, server, route, CAST(sum(calls) AS BIGINT) AS total,
                  CAST(coalesce(sum(calls) FILTER (WHERE sip_code = '200'), 0) AS BIGINT) AS answered
           FROM codes GROUP BY day, server, route),
mix AS (SELECT c.day, c.server, c.route,
               string_agg(c.sip_code || ': ' || printf('%.1f', c.calls / r.total * 100) || '%', ' | '
                          ORDER BY c.calls / r.total * 100 DESC, c.sip_code) AS sip_mix
        FROM codes c JOIN routes r USING (day, server, route)
        WHERE c.sip_code IS NOT NULL GROUP BY c.day, c.server, c.route)
SELECT r.day, r.server, r.route, r.total, r.answered, r.answered / r.total * 100 AS asr,
       r.answered / r.total * 100 < 5 AS flagged, coalesce(m.sip_mix, '') AS sip_mix
FROM routes r LEFT JOIN mix m USING (day, server, route)
"""
WINDOWED_ROUTE_ASR_SQL = """
WITH obs AS (
  SELECT time_bucket(INTERVAL 20 MINUTE, ts) AS window_start, server, route, calls,
         nullif(regexp_extract(sip_label, '[0-9]{3}'), '') AS sip_code
  FROM sip_counts WHERE calls <> 0)
SELECT window_start, server, route, CAST(sum(calls) AS BIGINT) AS total,
       CAST(coalesce(sum(calls) FILTER (WHERE sip_code = '200'), 0) AS BIGINT) AS answered,
       coalesce(sum(calls) FILTER (WHERE sip_code = '200'), 0) / sum(calls) * 100 AS asr
FROM obs GROUP BY window_start, server, route
"""
DAILY_LABEL_COUNTS_SQL = """
SELECT CAST(ts AS DATE) AS day, server, route, sip_label, CAST(sum(calls) AS BIGINT) AS calls
FROM sip_counts GROUP BY ALL
"""
NONZERO_COUNTS_SQL = "SELECT * FROM sip_counts WHERE calls <> 0"
LABEL_CODES_SQL = """
SELECT obs_id, sip_label, nullif(regexp_extract(sip_label, '[0-9]{3}'), '') AS sip_code
FROM sip_counts
"""
ALERT_SUBJECTS_SQL = """
SELECT server, 'Monitor SIP - ' || server || ' - ASR abaixo de 5%' AS subject FROM sip_servers
"""
