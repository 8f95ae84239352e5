"""Call-record jobs over ``cdr``: request filters and exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trunkline.operators import cdr as ops
from trunkline.session import new_run_dir, qualified, read_table
from trunkline.sinks.files import write_partition_files, write_text_files

# The standard export request of the reports: ten days of one busy device.
REQUEST = {"date_ini": "2026-03-10", "time_ini": "08:00", "date_end": "2026-03-20", "time_end": "18:00"}
REQUEST_DEVICE = 4100


def _cdr(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cdr")


def cdr_range_filter(spark: SparkSession, tables_dir: str, **request) -> DataFrame:
    """Calls from a start date and time to an end date and time, the end's
    last second included, every device."""
    req = {**REQUEST, **request}
    return ops.range_filter(_cdr(spark, tables_dir), **req)


def cdr_device_filter(spark: SparkSession, tables_dir: str, device_id: int | None = REQUEST_DEVICE) -> DataFrame:
    """Calls of one device (none or 0: every call)."""
    return ops.device_filter(_cdr(spark, tables_dir), device_id)


def export_calls_zip(calls: DataFrame, out_dir: str, stamp: dt.datetime | None = None) -> str:
    """Write ``calls`` ordered by ``call_ts, call_id`` as the one CSV of an
    archive ``cdr_<yyyyMMdd_HHmmss>.zip`` and return the archive's full path.

    Each task formats and compresses one range of the order.  No rows give a
    CSV with the header alone.
    """
    name = f"cdr_{stamp or dt.datetime.now():%Y%m%d_%H%M%S}"
    keyed = ops.with_csv_line(calls).withColumn("file_key", F.lit(name))
    files = calls.sparkSession.createDataFrame([(name, ops.CSV_HEADER)], "file_key string, header string")
    written = write_text_files(
        keyed, qualified(calls.sparkSession, out_dir), files=files, order=["call_ts", "call_id"], compress=True
    )
    return written.first()["path"]


def cdr_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The standard export request: a time range of one device as zipped CSV.

    Returns the exported rows.  The archive lands in ``out_dir`` or in a fresh
    folder under the session's shared state folder; its path is the
    ``archive`` entry in the metadata of the ``call_id`` column.
    """
    calls = ops.device_filter(ops.range_filter(_cdr(spark, tables_dir), **REQUEST), REQUEST_DEVICE)
    archive = export_calls_zip(calls, out_dir or new_run_dir(spark, "cdr_export"))
    return calls.withMetadata("call_id", {"archive": archive})


def cdr_csv_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All call records as CSV parts (one header each, CRLF), and each line."""
    lined = ops.with_csv_line(_cdr(spark, tables_dir))
    folder = qualified(spark, out_dir or new_run_dir(spark, "cdr_csv"))
    write_partition_files(lined, folder, header=ops.CSV_HEADER, prefix="cdr")
    return lined.select(*ops.CDR_COLUMNS, "line")


def zip_archive_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All call records as deflated zip archives of one CSV each, plus the
    manifest of what was written."""
    lined = ops.with_csv_line(_cdr(spark, tables_dir))
    folder = qualified(spark, out_dir or new_run_dir(spark, "cdr_zip"))
    manifest = write_partition_files(lined, folder, header=ops.CSV_HEADER, prefix="cdr", compress=True)
    return manifest.select(F.col("file").alias("archive"), "entry", "rows")


def cdr_disposition_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The everyday call report: calls, answered calls and total duration per
    day, device and disposition.  A record delivered twice counts once."""
    calls = _cdr(spark, tables_dir).distinct()
    return calls.groupBy(
        F.to_date("call_ts").alias("day"), "device_id", F.upper("disposition").alias("disposition")
    ).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(F.when(F.upper("disposition") == "ANSWERED", 1)).alias("answered"),
        F.coalesce(F.sum("duration_s"), F.lit(0)).cast("bigint").alias("duration_s"),
    )


def cdr_peak_concurrency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device and day, the most calls in progress at once and when that was
    first reached, to size trunks and licences."""
    return ops.peak_concurrency(_cdr(spark, tables_dir).distinct())


# ---------------------------------------------------------------------------
# Equivalent DuckDB statements.

RANGE_SQL = """
SELECT * FROM cdr
WHERE call_ts >= TIMESTAMP '2026-03-10 08:00:00' AND call_ts < TIMESTAMP '2026-03-20 18:00:01'
"""
DEVICE_SQL = "SELECT * FROM cdr WHERE device_id = 4100"
DISPOSITION_SUMMARY_SQL = """
SELECT CAST(call_ts AS DATE) AS day, device_id, upper(disposition) AS disposition, count(*) AS calls,
       count(*) FILTER (WHERE upper(disposition) = 'ANSWERED') AS answered,
       CAST(coalesce(sum(duration_s), 0) AS BIGINT) AS duration_s
FROM (SELECT DISTINCT * FROM cdr) GROUP BY 1, 2, 3
"""
RANGE_DEVICE_SQL = RANGE_SQL + " AND device_id = 4100"
