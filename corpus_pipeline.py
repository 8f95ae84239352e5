"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before left, and its result is written to shared storage
and read again, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trunkline.llm import jaccard_join, jobs, mixing, packing, substring_dedup, toxicity
from trunkline.session import new_run_dir, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that score as toxic, by a model fitted on all labels."""
    model = toxicity.fit_labelled(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(toxicity.toxicity(F.col("text"), model) < toxicity.DECISION)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones, that with the smallest id.

    ``docs`` must be read from files: a row's place there is its key, as ids may repeat or be null.
    Documents without words resemble nothing and all stay.
    """
    keyed = docs.withColumn("_key", F.xxhash64("_metadata.file_path", "_metadata.row_index"))
    ranked = keyed.select("_key", F.col("doc_id").alias("_id"))
    groups = jaccard_join.similar_documents(keyed.select(F.col("_key").alias("doc_id"), "text"), length=5, percent=80)
    first = (
        groups.join(ranked, F.col("doc_id") == F.col("_key"))
        .groupBy("component_id")
        .agg(F.min(F.struct(F.col("_id").isNull(), "_id", "_key")).getField("_key").alias("_key"))
    )
    return keyed.join(first, "_key", "left_semi").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop runs of 20 words that occurred before; a document may be left empty."""
    kept = substring_dedup.drop_repeated_passages(docs, length=20)
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return kept.withColumn("n_chars", n_chars).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or sample documents so that sources reach their weights at 150% of the words."""
    sized = docs.withColumn("size", jobs.word_count(F.col("text")))
    mixed = mixing.mix_sources(sized, jobs.source_weights(docs), share=1.5, max_epochs=2)
    repeated = mixing.repeat_texts(mixed)
    return repeated.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 4096 tokens."""
    return packing.pack_documents(docs, jobs.TOKENIZER, end_id=2, capacity=4096)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces."""
    folder, docs = new_run_dir(spark, "corpus"), read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
