"""Mixing text sources to target weights by capped water-filling, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trunkline.session import materialize

# Slices of a source's seeded order; each slice is ordered on its own, so a huge source spreads out.
SLICES = 4096


def _source_key(column: str):
    """A source as a join key that is never null."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))


def allocate(sources: DataFrame, total_words: float, max_epochs: float) -> DataFrame:
    """Add ``target`` words to ``sources(source_size, weight)``.

    Targets are proportional to weight, but none exceeds ``max_epochs`` times its source's size; what
    a clamped source cannot take is shared again by weight until no target is above its cap.  If all
    caps together are below ``total_words``, every source gets its cap.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level, before = 0.0, None
    while level != before:
        clamped = cap <= F.col("weight") * F.lit(level)
        taken, weight = sources.agg(
            F.coalesce(F.sum(F.when(clamped, cap)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~clamped, F.col("weight").cast("double"))), F.lit(0.0)),
        ).first()
        before, level = level, max(level, (total_words - taken) / weight) if weight else level
    all_clamped = F.lit(weight == 0) & (F.col("weight") > 0)
    return sources.withColumn("target", F.when(all_clamped, cap).otherwise(F.least(cap, F.col("weight") * F.lit(level))))


def mix_sources(docs: DataFrame, weights: DataFrame, share: float, max_epochs: float, seed: int = 0) -> DataFrame:
    """Decide how many words of each row of ``docs(doc_id, source, size, ...)`` a mix takes.

    ``weights(source, weight)`` has one row per source; a source that it lacks gets nothing.  The mix
    holds ``share`` times the words of all rows.  A source whose target is e times its size repeats
    every document floor(e) times; the fraction goes to documents in a seeded random order, the last
    of them in part, so the words taken equal the target to the nearest word.

    Adds ``source_size``, ``target`` and ``taken``.  Nulls: a null source is a source of its own, a
    null size counts as 0.  Repeated rows count each; no rows give no rows.  Columns of ``docs`` named
    like the added ones are replaced.  Reruns with the same rows and seed agree.
    """
    docs = docs.drop("source_size", "target", "taken").withColumns({
        "size": F.coalesce(F.col("size").cast("bigint"), F.lit(0).cast("bigint")),
        "_source": _source_key("source"),
    })
    sizes = docs.groupBy("_source").agg(F.sum("size").alias("source_size"))
    wanted = weights.select(_source_key("source").alias("_source"), F.col("weight").cast("double").alias("weight"))
    sources = materialize(sizes.join(wanted, "_source", "left").fillna({"weight": 0.0}))
    words = sources.agg(F.sum("source_size")).first()[0] or 0
    sources = allocate(sources, share * words, max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    sources = sources.withColumn("_whole", whole).withColumn(
        "_extra", F.round("target").cast("bigint") - F.col("_whole") * F.col("source_size")
    )

    order = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("size"))
    placed = docs.withColumn("_order", order).withColumn("_slice", F.pmod("_order", F.lit(SLICES)))
    earlier = Window.partitionBy("_source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (
        placed.groupBy("_source", "_slice")
        .agg(F.sum("size").alias("_words"))
        .withColumn("_before", F.coalesce(F.sum("_words").over(earlier), F.lit(0)))
        .join(sources.drop("weight"), "_source")
        .drop("_words")
    )
    within = (
        Window.partitionBy("_source", "_slice")
        .orderBy("_order", "doc_id", "size")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.col("_extra") - F.col("_start")))
    return (
        placed.withColumn("_start_in_slice", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(slices, ["_source", "_slice"])
        .withColumn("_start", F.col("_before") + F.col("_start_in_slice"))
        .withColumn("taken", (F.col("_whole") * F.col("size") + part).cast("bigint"))
        .drop("_source", "_slice", "_order", "_before", "_whole", "_extra", "_start", "_start_in_slice")
    )


def repeat_texts(mixed: DataFrame) -> DataFrame:
    """Turn the decisions of :func:`mix_sources` into rows: each text as often as the mix takes it.

    The last repetition may be of the text's first words only.  A text without words stays once if its
    source is taken at all.
    """
    times = F.when(F.col("size") == 0, (F.col("target") > 0).cast("int")).otherwise(F.ceil(F.col("taken") / F.col("size")))
    left = F.col("taken") - (F.col("_nth") - 1) * F.col("size")
    words = F.split(F.regexp_replace("text", r"^[\x20\x09-\x0D]+", ""), r"[\x20\x09-\x0D]+")
    part = F.array_join(F.slice(words, F.lit(1), left.cast("int")), " ")
    return (
        mixed.where(times > 0)
        .withColumn("_nth", F.explode(F.sequence(F.lit(1), times.cast("int"))))
        .withColumn("text", F.when(left < F.col("size"), part).otherwise(F.col("text")))
        .drop("_nth", "size", "source_size", "target", "taken")
    )
