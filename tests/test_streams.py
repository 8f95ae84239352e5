import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_matches, rows_of
from trunkline.plans import campaigns as cj
from trunkline.plans import streams
from trunkline.streaming.campaign_stream import CampaignLoadStream
from trunkline.streaming.sip_stream import PeriodMonitorStream


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_window_stream_equals_batch(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_matches(streams.sip_asr_stream(spark, tables), tables, streams.WINDOWED_FLAGGED_SQL)


def test_hourly_sample_equals_batch(spark, sf001):
    assert_matches(streams.sip_asr_hourly_sample(spark, sf001), sf001, streams.HOURLY_SAMPLE_SQL)


def test_incremental_load_equals_batch_load(spark, sf001):
    assert_matches(streams.campaign_incremental_load(spark, sf001), sf001, cj.CELLS_LOAD_SQL)


def _land(df, folder, column, values):
    """Land the rows of each key value as its own file in ``folder``."""
    for v in values:
        df.where(F.col(column) == v).coalesce(1).write.mode("append").parquet(folder)


def test_window_stream_restart_neither_loses_nor_double_counts(spark, sf001, scratch):
    counts = spark.read.parquet(f"{sf001}/sip_counts.parquet").withColumn("d", F.dayofmonth("ts"))
    days = sorted(r["d"] for r in counts.select("d").distinct().collect())
    landing = os.path.join(scratch, "landing")
    half = len(days) // 2
    cols = ["period_start", "server", "route", "total", "answered", "asr", "sip_mix"]
    expected = rows_of(
        streams.sip_asr_stream(spark, sf001).withColumnRenamed("window_start", "period_start").select(*cols).toPandas()
    )
    # Late data: after the restart, files holding earlier days arrive.
    _land(counts, landing, "d", days[half:])
    mon = PeriodMonitorStream(spark, landing, os.path.join(scratch, "state"), max_files_per_trigger=3)
    mon.run()
    _land(counts, landing, "d", days[:half])
    mon = PeriodMonitorStream(spark, landing, os.path.join(scratch, "state"), max_files_per_trigger=3)
    mon.run()
    assert rows_of(mon.results().select(*cols).toPandas()) == expected
    # A batch replayed under the same id (as after a failure) changes nothing.
    again = PeriodMonitorStream(spark, landing, os.path.join(scratch, "replay"))
    everything = spark.read.parquet(landing).drop("d")
    again._apply(everything, 0)
    again._apply(everything, 0)
    assert rows_of(again.results().select(*cols).toPandas()) == expected


def test_campaign_stream_restart_and_out_of_order_runs(spark, sf001, scratch):
    rows = spark.read.parquet(f"{sf001}/campaign_rows.parquet")
    runs = sorted(r["run_id"] for r in rows.select("run_id").distinct().collect())
    landing = os.path.join(scratch, "landing")
    root = os.path.join(scratch, "state")
    types = spark.read.parquet(f"{sf001}/campaign_types.parquet")
    # The latest run lands first, the earlier ones after a restart.
    _land(rows, landing, "run_id", runs[-1:])
    job = CampaignLoadStream(spark, landing, types, root, initial_table=f"{sf001}/campaigns.parquet",
                             max_files_per_trigger=1)
    job.run()
    _land(rows, landing, "run_id", runs[:-1])
    job = CampaignLoadStream(spark, landing, types, root, max_files_per_trigger=1)
    job.run()
    assert_matches(job.campaigns(), sf001, cj.CELLS_LOAD_SQL)
    reports = job.reports().collect()
    assert sorted(r["run_id"] for r in reports) == runs
    assert all(r["period_end"].hour == 23 and r["period_end"].minute == 59 for r in reports)
    # A replayed batch id is skipped.
    versions = job.table.current().number
    job._apply(rows.where(F.col("run_id") == runs[0]), 0)
    assert job.table.current().number == versions
