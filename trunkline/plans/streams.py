"""Streaming jobs, run to completion over the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trunkline.operators.campaigns import CAMPAIGN_COLUMNS
from trunkline.session import new_run_dir, read_table, state_root, table_path
from trunkline.streaming.campaign_stream import CampaignLoadStream
from trunkline.streaming.level_stream import LevelStream
from trunkline.streaming.sip_stream import PeriodMonitorStream, last_minutes_of_hour


def sip_asr_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes under 5% ASR per 20-minute period, reading ``sip_counts`` as a
    stream; every row counts, however late."""
    state_root(spark)
    mon = PeriodMonitorStream(spark, table_path(tables_dir, "sip_counts"), new_run_dir(spark, "sip_asr_stream"))
    mon.run()
    return mon.results().select(
        F.col("period_start").alias("window_start"), F.col("period_end").alias("window_end"),
        "server", "route", "total", "answered", "asr", "sip_mix",
    )


def sip_asr_hourly_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monitor as scheduled: on each hour, only the 20 minutes before it."""
    state_root(spark)
    mon = PeriodMonitorStream(
        spark, table_path(tables_dir, "sip_counts"), new_run_dir(spark, "sip_asr_hourly"),
        keep=last_minutes_of_hour(20),
    )
    mon.run()
    return mon.results()


def sip_asr_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a route's ASR shifts for good, reading ``sip_watch`` as a
    stream, to tell lasting changes from outages."""
    state_root(spark)
    stream = LevelStream(spark, table_path(tables_dir, "sip_watch"), new_run_dir(spark, "sip_asr_change_points"))
    stream.run()
    return stream.changes()


def campaign_incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply each landed run of campaign cells to the campaign table as a
    stream; returns the table once every landed run is applied."""
    state_root(spark)
    job = CampaignLoadStream(
        spark, table_path(tables_dir, "campaign_rows"), read_table(spark, tables_dir, "campaign_types"),
        new_run_dir(spark, "campaign_stream"), initial_table=table_path(tables_dir, "campaigns"),
    )
    job.run()
    return job.campaigns().select(*CAMPAIGN_COLUMNS)


# ---------------------------------------------------------------------------
# Equivalent DuckDB statements: the batch results the streams converge to.

_PERIOD_CTE = """
obs AS (
  SELECT time_bucket(INTERVAL 20 MINUTE, ts) AS period_start, server, route, calls,
         nullif(regexp_extract(sip_label, '[0-9]{3}'), '') AS sip_code
  FROM sip_counts WHERE calls <> 0 {extra}),
codes AS (SELECT period_start, server, route, sip_code, CAST(sum(calls) AS BIGINT) AS calls
          FROM obs GROUP BY ALL),
routes AS (SELECT period_start, server, route, CAST(sum(calls) AS BIGINT) AS total,
                  CAST(coalesce(sum(calls) FILTER (WHERE sip_code = '200'), 0) AS BIGINT) AS answered
           FROM codes GROUP BY ALL),
mix AS (SELECT c.period_start, c.server, c.route,
               string_agg(c.sip_code || ': ' || printf('%.1f', c.calls / r.total * 100) || '%', ' | '
                          ORDER BY c.calls / r.total * 100 DESC, c.sip_code) AS sip_mix
        FROM codes c JOIN routes r USING (period_start, server, route)
        WHERE c.sip_code IS NOT NULL GROUP BY ALL),
flagged AS (SELECT r.*, r.answered / r.total * 100 AS asr, coalesce(m.sip_mix, '') AS sip_mix
            FROM routes r LEFT JOIN mix m USING (period_start, server, route)
            WHERE r.answered / r.total * 100 < 5)
"""
WINDOWED_FLAGGED_SQL = "WITH " + _PERIOD_CTE.replace("{extra}", "") + """
SELECT period_start AS window_start, period_start + INTERVAL 20 MINUTE AS window_end, server, route,
       total, answered, asr, sip_mix
FROM flagged
"""
HOURLY_SAMPLE_SQL = "WITH " + _PERIOD_CTE.replace("{extra}", "AND minute(ts) >= 40") + """
SELECT period_start, period_start + INTERVAL 20 MINUTE AS period_end, server, route, total, answered, asr,
       sip_mix,
       CAST(row_number() OVER (PARTITION BY period_start, server ORDER BY asr DESC, route) AS INTEGER)
         AS "position"
FROM flagged
"""
