"""Embedding columns as checked rows and as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame) -> DataFrame:
    """Rows of ``table(vec_id, embedding)`` that can be compared, other columns dropped.

    Left out are null and zero vectors, vectors with a null or non-finite component, and vectors
    whose length is not the most common one.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    fit = table.select("vec_id", "embedding").where(finite & F.exists(x, lambda v: v != 0))
    common = fit.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return fit.where(F.size("embedding") == (common.n if common else 0))


def matrix(column: pa.ChunkedArray | pa.Array, kind: type = np.float64) -> np.ndarray:
    """A column of equally long vectors as a matrix, in double precision unless told otherwise."""
    chunk = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = chunk.flatten().to_numpy(zero_copy_only=False).astype(kind)
    return values.reshape(len(chunk), -1) if len(chunk) else np.zeros((0, 0))
