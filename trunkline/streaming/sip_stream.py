"""Streaming route monitor over fixed periods.

Every micro-batch is reduced to partial counts per (period, server, route,
code) and written under its day and batch id; the routes of every day the
batch touched are then recomputed from that day's partials and written with
dynamic partition overwrite.  Routes that are not flagged are written too, so
a day always replaces itself, even when late calls clear its last flagged
route.  Consequences:

* every row counts however late it arrives - there is no watermark to drop
  it, and no unbounded state store: the state is the partials table;
* a replayed batch overwrites its own partials, so a restart neither loses
  nor double-counts rows;
* the result table always equals a batch computation over all rows seen.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trunkline.operators import sip as ops
from trunkline.streaming.files import parquet_stream

PARTIAL_SCHEMA = (
    "period_start timestamp_ntz, period_end timestamp_ntz, server string, route string, "
    "sip_code string, calls bigint, day date, batch_id bigint"
)


def _partials(batch: DataFrame, minutes: int, keep: Callable[[Column], Column] | None) -> DataFrame:
    rows = batch.where(keep(F.col("ts"))) if keep is not None else batch
    w = F.window("ts", f"{minutes} minutes")
    rows = rows.select(
        w.start.alias("period_start"), w.end.alias("period_end"), "server", "route", "sip_label", "calls"
    )
    per_code = ops.code_calls(rows, keys=("period_start", "period_end", "server", "route"))
    return per_code.withColumn("day", F.to_date("period_start"))


def routes_from_partials(partials: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Periods and routes from per-code partial counts, with ``flagged`` for a low ASR."""
    per_code = partials.groupBy("period_start", "period_end", "server", "route", "sip_code").agg(
        F.sum("calls").alias("calls")
    )
    keys = ("period_start", "period_end", "server", "route")
    g = per_code.groupBy(*keys).agg(
        F.sum("calls").alias("total"),
        F.coalesce(F.sum(F.when(F.col("sip_code") == "200", F.col("calls"))), F.lit(0).cast("bigint")).alias("answered"),
        F.collect_list(F.when(F.col("sip_code").isNotNull(), F.struct("sip_code", "calls"))).alias("_codes"),
    )
    stats = g.withColumn("asr", F.try_divide(F.col("answered"), F.col("total")) * F.lit(100.0)).withColumn(
        "sip_mix", ops.mix_text(F.col("_codes"), F.col("total"))
    ).drop("_codes")
    return stats.withColumn("flagged", F.col("asr") < threshold).withColumn("day", F.to_date("period_start"))


class PeriodMonitorStream:
    """A restartable stream of flagged routes per fixed period.

    ``root`` is a folder on shared storage holding ``checkpoint/``,
    ``partials/`` and ``results/``.  ``keep`` optionally filters rows by
    time (the hourly sample keeps the last 20 minutes of each hour).
    """

    def __init__(self, spark: SparkSession, source: str, root: str, minutes: int = 20,
                 keep: Callable[[Column], Column] | None = None, threshold: float = 5.0,
                 max_files_per_trigger: int | None = None):
        self.spark, self.source, self.root = spark, source, root.rstrip("/")
        self.minutes, self.keep, self.threshold = minutes, keep, threshold
        self.max_files = max_files_per_trigger

    @property
    def partials_path(self) -> str:
        return f"{self.root}/partials"

    @property
    def results_path(self) -> str:
        return f"{self.root}/results"

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        partials = _partials(batch, self.minutes, self.keep).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        # A replayed batch has the same days, so it replaces all that it wrote before.
        (
            partials.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day", "batch_id")
            .parquet(self.partials_path)
        )
        every = spark.read.schema(PARTIAL_SCHEMA).parquet(self.partials_path)
        days = [r["day"] for r in every.where(F.col("batch_id") == batch_id).select("day").distinct().collect()]
        if not days:
            return
        result = routes_from_partials(every.where(F.col("day").isin(days)), self.threshold)
        (
            result.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day")
            .parquet(self.results_path)
        )

    def run(self, available_now: bool = True, timeout_s: float | None = None):
        stream = parquet_stream(self.spark, self.source, self.max_files)
        writer = stream.writeStream.foreachBatch(self._apply).option(
            "checkpointLocation", f"{self.root}/checkpoint"
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        query = writer.start()
        if available_now:
            query.awaitTermination(timeout_s)
        return query

    def results(self) -> DataFrame:
        cols = ["period_start", "period_end", "server", "route", "total", "answered", "asr", "sip_mix", "position"]
        try:
            flagged = self.spark.read.parquet(self.results_path).where("flagged")
            return ops.rank_flagged(flagged, ("period_start", "server")).select(*cols)
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
                raise
            schema = ("period_start timestamp_ntz, period_end timestamp_ntz, server string, route string, "
                      "total bigint, answered bigint, asr double, sip_mix string, position int")
            return self.spark.createDataFrame([], schema)


def last_minutes_of_hour(minutes: int = 20) -> Callable[[Column], Column]:
    """Rows whose time falls in the last ``minutes`` of their hour."""
    return lambda ts: F.minute(ts) >= 60 - minutes
