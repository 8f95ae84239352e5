"""Opening a landed Parquet table as a file stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def parquet_stream(spark: SparkSession, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a Parquet table: a folder of files, or a single landed file.

    New files are picked up whole; a file is never split across
    micro-batches, so a run landed as one file is applied in one batch.
    """
    schema = spark.read.parquet(table).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    local = table[len("file:"):] if table.startswith("file:") else table
    if "://" not in table and os.path.isfile(local):
        folder, name = os.path.split(local.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(table)
