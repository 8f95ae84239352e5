"""A keyed table kept by day, for rows whose time may be corrected later.

It commits versions as ``SnapshotTable`` does, with one folder for each day
instead of each bucket.  A load rewrites only the days that it changes.  When
it gives a row a time on another day, the row leaves its old day.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trunkline.session import materialize
from trunkline.sinks.snapshot import SnapshotTable, Version

_EPOCH = dt.date(1970, 1, 1)


class DayTable(SnapshotTable):
    def __init__(self, spark: SparkSession, root: str, schema: str, key: str, time: str, order: Sequence[str]):
        """``order`` names the columns that tell which of two rows of a key is newer."""
        super().__init__(spark, root, key, buckets=0)
        self.schema, self.time, self.order = schema, time, order

    def _rows(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read(self, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
        """All rows, or those of the days from ``first`` to ``last``; no other day's files are opened."""
        version = self.current()
        lowest, highest = (first or dt.date.min) - _EPOCH, (last or dt.date.max) - _EPOCH
        files = version.files.items() if version else ()
        return self._rows([path for day, path in files if lowest.days <= day <= highest.days])

    def load(self, rows: DataFrame, note: str = "") -> int | None:
        """Add ``rows``, one per key, or put them in the place of older rows with their keys.

        Rows that are no newer than the stored ones change nothing, so a load can be repeated and loads
        may come in any order.  Returns the number of the version, which stays if nothing changed.
        """
        old, order = self.current(), F.struct(*self.order)
        files = dict(old.files) if old else {}
        day = F.unix_date(F.to_date(self.time))
        rows = materialize(rows)
        lowest, highest = rows.agg(F.min(self.key), F.max(self.key)).first()
        # Files are sorted by key, so these bounds skip most of a long history.
        stored = self._rows(list(files.values())).where(F.col(self.key).between(lowest, highest))
        stored = stored.select(self.key, day.alias("_old_day"), order.alias("_old"))
        newer = rows.join(stored, self.key, "left").where(F.col("_old").isNull() | (order > F.col("_old")))
        newer = materialize(newer.withColumn("_day", day).drop("_old"))
        changed = {d for pair in newer.select("_day", "_old_day").distinct().collect() for d in pair if d is not None}
        if not changed:
            return old and old.number
        number = old.number + 1 if old else 0
        folder = f"{self.root}/version-{number:06d}-{uuid.uuid4().hex[:8]}"
        kept = self._rows([files[d] for d in changed if d in files]).join(newer.select(self.key), self.key, "left_anti")
        merged = kept.unionByName(newer.drop("_day", "_old_day")).withColumn("day", F.to_date(self.time))
        # Rebalancing gives a small day one file and splits a busy one over several tasks.
        merged.hint("rebalance", "day").sortWithinPartitions("day", self.key).write.partitionBy("day").parquet(folder)
        written = [r[0] for r in self.spark.read.parquet(folder).select("day").distinct().collect()]
        files = {d: path for d, path in files.items() if d not in changed}
        files |= {(d - _EPOCH).days: f"{folder}/day={d}" for d in written}
        self._append_log(Version(number, 0, files), note)
        return number
