"""A keyed table kept as immutable Parquet files in buckets, plus a commit log.

A row's bucket is a hash of its key.  A load writes new files for the buckets
that its keys fall into and leaves the files of all others as they are, so a
small load of a large table stays small.  A version is a row of the log that
names the folder of every bucket.  It is appended only after the files are
written: a failed or partial write never replaces the table, and files are
never overwritten while they are being read.  One writer at a time is assumed.

Layout under ``root``::

    log/                                Parquet, one row per committed version
    version-000001-<uid>/_bucket=7/     what version 1 wrote of bucket 7
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trunkline.operators.upsert import merge_latest
from trunkline.session import materialize

_LOG_SCHEMA = (
    "version bigint, buckets int, files array<struct<bucket: int, path: string>>, note string, committed_at timestamp_ntz"
)


@dataclass
class Version:
    """A committed state: the folder of each bucket.  A table that was adopted
    whole has one folder under None until its first load."""

    number: int
    buckets: int
    files: dict[int | None, str]


class SnapshotTable:
    def __init__(self, spark: SparkSession, root: str, key: str, buckets: int = 32):
        """``buckets`` counts for a table without versions; others keep their
        own.  Choose it so that one task can hold and write a bucket."""
        self.spark, self.key, self.buckets = spark, key, buckets
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/log"

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_LOG_SCHEMA).parquet(self.log_path)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def current(self) -> Version | None:
        log = self._log()
        top = log.orderBy(F.col("version").desc()).first() if log is not None else None
        return top and Version(top["version"], top["buckets"], {f["bucket"]: f["path"] for f in top["files"]})

    def has_note(self, note: str) -> bool:
        """Whether a version was committed with ``note`` (used to skip replayed batches)."""
        log = self._log()
        return log is not None and not log.where(F.col("note") == note).isEmpty()

    def _committed(self) -> Version:
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"no committed snapshot under {self.root}")
        return version

    def read(self) -> DataFrame:
        return self.spark.read.parquet(*self._committed().files.values())

    def _append_log(self, version: Version, note: str) -> None:
        row = [(version.number, version.buckets, list(version.files.items()), note, dt.datetime.now())]
        self.spark.createDataFrame(row, _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)

    def adopt(self, path: str, note: str = "initial") -> None:
        """Register an existing Parquet table as version 0 without copying it."""
        if self.current() is not None:
            raise ValueError("table already has versions")
        self._append_log(Version(0, self.buckets, {None: path}), note)

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(buckets)).cast("int")

    def upsert(self, updates: DataFrame, columns: Sequence[str], note: str = "") -> int:
        """Merge ``updates``, one row per key with order keys, as the next version.

        Only buckets with an updated key are read and written; see
        ``operators.upsert.merge_latest`` for the rule.  The first load of an
        adopted table writes all of them."""
        old = self._committed()
        bucket = self._bucket(old.buckets)
        updates = materialize(updates)
        touched = {r[0] for r in updates.select(bucket).distinct().collect()}
        if None in old.files:
            touched, target = set(range(old.buckets)), self.read()
        else:
            held = [old.files[b] for b in touched if b in old.files]
            target = self.spark.read.parquet(*held) if held else updates.limit(0)
        number, files = old.number + 1, {b: path for b, path in old.files.items() if b is not None}
        if touched:
            folder = f"{self.root}/version-{number:06d}-{uuid.uuid4().hex[:8]}"
            merged = merge_latest(target, updates, self.key, columns).withColumn("_bucket", bucket)
            merged.repartition("_bucket").write.partitionBy("_bucket").parquet(folder)
            # Buckets that no key falls into have no folder.
            written = self.spark.read.parquet(folder).select("_bucket").distinct().collect()
            files |= {r[0]: f"{folder}/_bucket={r[0]}" for r in written}
        self._append_log(Version(number, old.buckets, files or old.files), note)
        return number
