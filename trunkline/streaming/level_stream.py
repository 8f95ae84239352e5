"""Lasting shifts of a route's ASR, from a restartable stream of response counts.

Every micro-batch leaves its calls per route and day as a small table of its
own, which a replay overwrites.  The days are summed up over all batches when
the result is asked for, so late rows count and none counts twice.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trunkline.operators import sip as ops
from trunkline.streaming.files import parquet_stream

_DAILY = "server string, route string, day date, total bigint, answered bigint, batch_id bigint"
CHANGES = "server string, route string, changed_on date, old_asr double, new_asr double"


def level_changes(total: list[int], answered: list[int], points: float = 10.0, days: int = 3) -> list[tuple[int, float, float]]:
    """Places at which the ASR leaves its level for at least ``days`` days, with the old and the new ASR.

    A level needs ``days`` days of its own before it can be left."""
    asr = lambda i, j: sum(answered[i:j]) / sum(total[i:j]) * 100
    changes, start = [], 0
    for i in range(days, len(total) - days + 1):
        if i - start < days:
            continue
        old = asr(start, i)
        away = [asr(j, j + 1) - old for j in range(i, i + days)]
        if min(away) >= points or max(away) <= -points:
            changes.append((i, old, asr(i, i + days)))
            start = i
    return changes


def _route_changes(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("day")
    found = level_changes(days["total"].tolist(), days["answered"].tolist())
    keys = (days["server"].iloc[0], days["route"].iloc[0])
    return pd.DataFrame([(*keys, days["day"].iloc[i], old, new) for i, old, new in found], columns=["server", "route", "changed_on", "old_asr", "new_asr"])


class LevelStream:
    """``root`` is a folder on shared storage for ``checkpoint/`` and ``daily/``."""

    def __init__(self, spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None):
        self.spark, self.source, self.root = spark, source, root.rstrip("/")
        self.max_files = max_files_per_trigger

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        daily = ops.route_stats(batch.withColumn("day", F.to_date("ts")), ("server", "route", "day"), with_mix=False)
        daily.drop("asr").write.mode("overwrite").parquet(f"{self.root}/daily/batch_id={batch_id}")

    def run(self, timeout_s: float | None = None) -> None:
        """Take in everything landed so far."""
        stream = parquet_stream(self.spark, self.source, self.max_files).writeStream.foreachBatch(self._apply)
        query = stream.option("checkpointLocation", f"{self.root}/checkpoint").trigger(availableNow=True).start()
        query.awaitTermination(timeout_s)

    def changes(self) -> DataFrame:
        """Change points of every route, over all that was taken in."""
        daily = self.spark.read.schema(_DAILY).parquet(f"{self.root}/daily")
        days = daily.groupBy("server", "route", "day").agg(F.sum("total").alias("total"), F.sum("answered").alias("answered"))
        return days.groupBy("server", "route").applyInPandas(_route_changes, CHANGES)
