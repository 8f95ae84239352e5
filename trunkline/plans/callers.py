"""Caller jobs over ``caller_calls``: lost calls, cloned numbers and bulk callers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trunkline.operators import callers as ops
from trunkline.session import read_table


def cdr_redial_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Callers who tried a number again within 15 minutes, and whether and when
    they got through, to see what failed calls cost customers."""
    return ops.redial_sessions(read_table(spark, tables_dir, "caller_calls"))


def cdr_caller_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Callers in several calls at once, a sign of cloned or spoofed numbers."""
    return ops.caller_overlaps(read_table(spark, tables_dir, "caller_calls"))


def cdr_distinct_callees_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different numbers called in the last seven days, per caller and day, to
    find bulk callers."""
    return ops.trailing_callees(read_table(spark, tables_dir, "caller_calls"))


# ---------------------------------------------------------------------------
# Equivalent DuckDB statements.

REDIAL_SESSIONS_SQL = """
WITH gaps AS (
  SELECT *, call_ts - lag(call_ts) OVER pair >= INTERVAL 15 MINUTE AS opens
  FROM caller_calls WHERE callee IS NOT NULL WINDOW pair AS (PARTITION BY caller, callee ORDER BY call_ts, call_id)),
sessions AS (
  SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY caller, callee ORDER BY call_ts, call_id ROWS UNBOUNDED PRECEDING) AS session
  FROM gaps),
answers AS (
  SELECT *, min(call_ts) FILTER (WHERE upper(disposition) = 'ANSWERED') OVER (PARTITION BY caller, callee, session) AS answered_at
  FROM sessions)
SELECT caller, callee, min(call_ts) AS session_start, max(call_ts) AS last_attempt, count(*) AS attempts,
       any_value(answered_at) AS answered_at, count(*) FILTER (WHERE answered_at IS NULL OR call_ts < answered_at) AS failed_before
FROM answers GROUP BY caller, callee, session HAVING count(*) >= 2
"""
TRAILING_CALLEES_SQL = """
WITH days AS (SELECT DISTINCT caller, CAST(call_ts AS DATE) AS day FROM caller_calls)
SELECT d.caller, d.day, count(DISTINCT c.callee) AS callees, count(*) AS calls
FROM days d JOIN caller_calls c ON c.caller = d.caller AND CAST(c.call_ts AS DATE) BETWEEN d.day - 6 AND d.day
GROUP BY 1, 2
"""
