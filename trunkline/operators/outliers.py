"""Values far above what is usual for their group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Values between 0 and 1 are first counted in so many bins.
BINS = 1024


def exact_medians(rows: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """``keys, name``: the median of ``value`` per group, the mean of the middle two if even.

    Counts per bin tell which bins hold the middle rows; only the different
    values in there are put in order, however large a group is.
    """
    binned = rows.select(*keys, F.col(value).alias("_v"), F.floor(F.col(value) * BINS).alias("_bin"))
    group, upto = Window.partitionBy(*keys), Window.partitionBy(*keys).orderBy("_bin")
    bins = binned.groupBy(*keys, "_bin").agg(F.count(F.lit(1)).alias("_n")).select(
        *keys, "_bin", (F.sum("_n").over(upto) - F.col("_n")).alias("_before"), F.sum("_n").over(upto).alias("_upto"),
        F.sum("_n").over(group).alias("_all"),
    )
    low, high = F.expr("(_all + 1) div 2"), F.expr("_all div 2 + 1")
    middle = bins.where((F.col("_before") < high) & (F.col("_upto") >= low)).drop("_upto")
    values = binned.join(middle, [*keys, "_bin"]).groupBy(*keys, "_bin", "_before", "_all", "_v").agg(F.count(F.lit(1)).alias("_n"))
    rank = F.col("_before") + F.sum("_n").over(Window.partitionBy(*keys, "_bin").orderBy("_v"))
    ranked = values.withColumn("_rank", rank)
    return ranked.groupBy(*keys).agg(
        ((F.min(F.when(F.col("_rank") >= low, F.col("_v"))) + F.min(F.when(F.col("_rank") >= high, F.col("_v")))) / 2).alias(name)
    )


def far_above(rows: DataFrame, keys: Sequence[str], value: str, times: float = 5.0, least: float = 0.05) -> DataFrame:
    """Rows whose ``value`` exceeds their group's median (``usual``) by more than ``least`` and by more
    than ``times`` the group's median distance from it (``spread``)."""
    keys = list(keys)
    known = rows.join(exact_medians(rows, keys, value, "usual"), keys)
    away = known.withColumn("_away", F.abs(F.col(value) - F.col("usual")))
    judged = known.join(exact_medians(away, keys, "_away", "spread"), keys)
    above = F.col(value) - F.col("usual")
    return judged.where((above > times * F.col("spread")) & (above > least))
