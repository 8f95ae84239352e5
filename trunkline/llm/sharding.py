"""Uniform shuffle of a table into shards of exact sizes.

The driver draws, from the row count of each input partition alone, how many of its rows go to each
shard (a hypergeometric communication matrix).  Every partition deals its rows out in a random order
by those counts, rows are exchanged, and each shard orders what it got at random again.  All
assignments of rows to shard places are equally likely, and no shard is ever over or under its size
(Sanders, "Random permutations on distributed, external and hierarchical memory").
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Bits of a row's second random key that spread one shard's rows over tasks.
BLOCK_BITS = 10
# numpy draws multivariate hypergeometric counts for populations below this.
_POPULATION = 10**9


def communication_matrix(rows: list[int], n_shards: int, seed: int) -> np.ndarray:
    """Rows that each input partition sends to each shard; shard sizes differ by one at most."""
    rng = np.random.default_rng(seed)
    total = sum(rows)
    left = np.array([total // n_shards + (s < total % n_shards) for s in range(n_shards)], np.int64)
    matrix = np.zeros((len(rows), n_shards), np.int64)
    for i, n in enumerate(rows):
        if left.sum() < _POPULATION:
            matrix[i] = rng.multivariate_hypergeometric(left, n)
        else:
            places = rng.choice(int(left.sum()), n, replace=False, shuffle=False)
            matrix[i] = np.bincount(np.searchsorted(np.cumsum(left), places, "right"), minlength=n_shards)
        left -= matrix[i]
    return matrix


def _deal(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            rng = np.random.default_rng([seed, part])
            shards = rng.permutation(np.repeat(np.arange(len(counts), dtype=np.int32), counts))
            keys = rng.integers(0, 2**62, len(shards))
            for i in range(0, len(shards), 100_000):
                at = np.arange(i, min(i + 100_000, len(shards)), dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array((part << 33) + at), pa.array(shards[at]), pa.array(keys[at])], names=["_row", "shard", "_key"]
                )


def shuffle_into_shards(table: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``n_shards - 1``) and ``slot`` (gapless from 0 in each shard) to every row.

    ``table`` must have stable partitions, as files or checkpoints do: the first pass counts their
    rows, the second deals them out, and a row without a place stops the job.  Values are never
    looked at, so nulls, ties and repeated rows need no care; columns named like the added ones are
    replaced; an empty table stays empty.
    """
    spark = table.sparkSession
    table = table.drop("shard", "slot").withColumn("_row", F.monotonically_increasing_id())
    part = F.shiftright("_row", 33).cast("int")
    counts = {p: n for p, n in table.groupBy(part).count().collect()}  # one number for each input partition
    parts = sorted(counts)
    matrix = communication_matrix([counts[p] for p in parts], n_shards, seed)
    dealt = (
        spark.createDataFrame([(p, row) for p, row in zip(parts, matrix.tolist())], "part int, counts array<bigint>")
        .repartition(max(1, min(len(parts), spark.sparkContext.defaultParallelism * 4)), "part")
        .mapInArrow(lambda batches: _deal(batches, seed), "_row bigint, shard int, _key bigint")
        .withColumn("_block", F.shiftright("_key", 62 - BLOCK_BITS))
    )
    earlier = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        dealt.groupBy("shard", "_block")
        .count()
        .select("shard", "_block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    )
    place = F.row_number().over(Window.partitionBy("shard", "_block").orderBy("_key", "_row")) - 1
    places = (
        dealt.withColumn("_place", place)
        .join(blocks, ["shard", "_block"])
        .select("_row", "shard", (F.col("_before") + F.col("_place")).alias("slot"))
    )
    found = F.when(F.col("slot").isNull(), F.raise_error(F.lit("input partitions changed between two reads")))
    return table.join(places, "_row", "left").withColumn("slot", found.otherwise(F.col("slot"))).drop("_row")
