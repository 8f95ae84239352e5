"""Streaming daily campaign load: each landed run upserted as it arrives.

Each micro-batch holds whole runs (a run is landed as one file, and the
file source never splits a file).  A run that goes on in a later batch stops
the stream, because its first rows may hide or repeat later ones.  The batch is classified, its accepted
rows collapsed to the latest run per id and merged into the touched buckets
of the snapshot table with "newer run wins" order keys, so runs take effect in
``landed_at, run_id`` order whatever order they arrive in.  A batch whose
id is already in the snapshot log is skipped on replay, so a restart
applies no run twice and skips none.  A report row per run gives its
period (the day before ``landed_at``) and accepted count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trunkline.functions.periods import previous_day_period
from trunkline.operators import campaigns as camp
from trunkline.operators.upsert import latest_per_key
from trunkline.sinks.snapshot import SnapshotTable
from trunkline.streaming.files import parquet_stream


class CampaignLoadStream:
    def __init__(self, spark: SparkSession, source: str, types: DataFrame, root: str,
                 initial_table: str | None = None, max_files_per_trigger: int | None = None):
        self.spark, self.source, self.types = spark, source, types
        self.root = root.rstrip("/")
        self.table = SnapshotTable(spark, f"{self.root}/campaigns", "campaign_id")
        self.initial_table = initial_table
        self.max_files = max_files_per_trigger

    @property
    def reports_path(self) -> str:
        return f"{self.root}/reports"

    def _check_whole(self, batch: DataFrame, batch_id: int) -> None:
        if not self.table.has_note(f"batch-{batch_id - 1}"):
            return
        earlier = self.reports().where(F.col("batch_id") != batch_id)
        split = batch.select("run_id").distinct().join(earlier, "run_id", "left_semi").first()
        if split:
            raise ValueError(f"run {split['run_id']} is spread over several files; land each run as one file")

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        note = f"batch-{batch_id}"
        if self.table.has_note(note):
            return
        batch = batch.persist()
        try:
            self._check_whole(batch, batch_id)
            classified = camp.classify_rows(batch)
            accepted = classified.where(F.col("outcome") == "accepted")
            enriched = camp.lookup_type_ids(accepted, self.types)
            stamped = enriched.withColumn("_applied_at", F.col("landed_at")).withColumn("_applied_run", F.col("run_id"))
            cols = [*camp.CAMPAIGN_COLUMNS, "_applied_at", "_applied_run"]
            updates = latest_per_key(stamped.select(*cols), "campaign_id", ["_applied_at", "_applied_run"])
            runs = batch.groupBy("run_id").agg(F.min("landed_at").alias("landed_at"))
            counts = classified.groupBy("run_id").agg(F.count(F.when(F.col("outcome") == "accepted", 1)).alias("accepted"))
            start, end = previous_day_period("landed_at")
            report = runs.join(counts, "run_id", "left").select(
                "run_id", start.alias("period_start"), (end - F.expr("INTERVAL 1 MINUTE")).alias("period_end"),
                F.coalesce("accepted", F.lit(0)).cast("bigint").alias("accepted"),
                F.lit(batch_id).cast("bigint").alias("batch_id"),
            )
            report.write.mode("overwrite").parquet(f"{self.reports_path}/batch_id={batch_id}")
            self.table.upsert(updates, camp.CAMPAIGN_COLUMNS[1:], note)
        finally:
            batch.unpersist()

    def run(self, timeout_s: float | None = None):
        if self.table.current() is None:
            if self.initial_table is not None:
                self.table.adopt(self.initial_table)
            else:
                raise ValueError("no campaign table to load into")
        stream = parquet_stream(self.spark, self.source, self.max_files)
        query = (
            stream.writeStream.foreachBatch(self._apply)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination(timeout_s)
        return query

    def campaigns(self) -> DataFrame:
        return self.table.read().select(*camp.CAMPAIGN_COLUMNS)

    def reports(self) -> DataFrame:
        return self.spark.read.parquet(self.reports_path)
