"""Session-level helpers: where tables live and where jobs keep state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as a URI; a path without a scheme is one on the session's default file system."""
    if "://" in path:
        return path
    if path.startswith("file:"):
        return "file:///" + path[len("file:") :].lstrip("/")
    default = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS", "file:///")
    return default.rstrip("/").removesuffix(":") + ("://" if default.rstrip("/").endswith(":") else "") + path


def state_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, snapshots and exports, as a URI.

    The cluster names it in ``spark.checkpoint.dir``.  Where that is unset, a fresh folder on the
    default file system serves.  A local one only does when all of Spark runs on this machine.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = qualified(spark, f"/tmp/trunkline-{uuid.uuid4().hex}")
        if root.startswith("file:"):
            if not spark.sparkContext.master.startswith("local"):
                raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
            root = qualified(spark, tempfile.mkdtemp(prefix="trunkline-"))
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return qualified(spark, root).rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage, so
    expensive upstream work (Python parsing) runs once for several uses and
    lost executors recompute nothing upstream."""
    state_root(df.sparkSession)
    return df.checkpoint(eager=True)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """URI of a folder unique to one run of ``job`` under the shared state root."""
    return f"{state_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
