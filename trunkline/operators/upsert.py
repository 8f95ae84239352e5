"""Keyed upserts: insert new keys, replace every other column of matching keys.

Batches may arrive out of order, so every applied row remembers the order
key of the batch that wrote it (``_applied_at``, ``_applied_run``).  A
merge keeps, per key, the row with the newest order key; rows of the
original table carry NULL order keys and lose to any batch.  Applying the
same batches again therefore changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER_COLUMNS = ("_applied_at", "_applied_run")


def latest_per_key(batch: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Collapse a batch to one row per key: the row with the greatest ``order``.

    A grouped ``max_by`` runs as a partial aggregate before the shuffle, so a
    key repeated across many runs costs one row per map task.
    """
    value_cols = [c for c in batch.columns if c != key]
    agg = batch.groupBy(key).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_row")
    )
    return agg.select(key, *[F.col(f"_row.{c}").alias(c) for c in value_cols])


def merge_latest(target: DataFrame, updates: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Full outer join of the table and collapsed updates on ``key``.

    Both sides hold one row per key, so the join is skew-free.  An update wins
    when the target row has no order key or an older one.
    """
    for c in ORDER_COLUMNS:
        if c not in target.columns:
            target = target.withColumn(c, F.lit(None).cast(updates.schema[c].dataType))
    t = target.select(key, *columns, *ORDER_COLUMNS).alias("t")
    u = updates.select(key, *columns, *ORDER_COLUMNS).alias("u")
    joined = t.join(u, F.col(f"t.{key}") == F.col(f"u.{key}"), "full_outer")
    t_order = F.struct(*[F.col(f"t.{c}") for c in ORDER_COLUMNS])
    u_order = F.struct(*[F.col(f"u.{c}") for c in ORDER_COLUMNS])
    take_update = F.col(f"u.{key}").isNotNull() & (
        F.col(f"t.{key}").isNull() | F.col("t._applied_at").isNull() | (u_order >= t_order)
    )
    out = [F.when(take_update, F.col(f"u.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in (key, *columns, *ORDER_COLUMNS)]
    return joined.select(*out)
