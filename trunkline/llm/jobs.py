"""Corpus jobs over the landed tables: each applies one operator and returns digest columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trunkline.llm import ann_tree, embedding_dedup, jaccard_join, mixing, packing, sharding, substring_dedup, token_alignment, token_store, top_products, toxicity, url_reputation
from trunkline.session import materialize, read_table, state_root

# Maximal runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
TOKENIZER = "word_bpe_49k.json"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_weights(docs: DataFrame) -> DataFrame:
    """Weights 3, 1, 2, 3, ... for the sources of ``docs`` in the order of their names, null last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(F.lit(3), F.lit(1), F.lit(2)), rank % 3 + 1)
    return docs.select("source").distinct().withColumn("weight", weight)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix at 150% of the corpus takes from each document."""
    docs = read_table(spark, tables_dir, "documents")
    docs = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    mixed = mixing.mix_sources(docs, source_weights(docs), share=1.5, max_epochs=2)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    docs = read_table(spark, tables_dir, "documents")
    pieces = packing.pack_documents(docs, TOKENIZER, end_id=2, capacity=4096)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back and list each document's place and checksum."""
    docs = read_table(spark, tables_dir, "documents")
    folder = token_store.new_token_folder(spark, state_root(spark))
    files = token_store.write_token_files(docs, folder, TOKENIZER, end_id=1)
    return token_store.read_token_files(files, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def shuffled_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents at random into 16 shards whose row counts differ by one at most."""
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = sharding.shuffle_into_shards(docs, 16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 80% or more of their five-word shingles."""
    return jaccard_join.similar_documents(read_table(spark, tables_dir, "documents"), length=5, percent=80)


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every page: by rule, else by its host's record of poor or toxic documents.

    A page's path names the document it shows; documents with labels are the labelled outcomes.
    """
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    labels = read_table(spark, tables_dir, "labels").select(
        "doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int").alias("bad")
    )
    shown = F.regexp_extract(url_reputation.url_path(F.col("url")), r"/(\d{1,18})(?:\.\w+)?/?$", 1)
    outcomes = pages.select("url", F.when(shown != "", shown).cast("bigint").alias("doc_id")).join(labels, "doc_id")
    return url_reputation.filter_urls(
        pages,
        outcomes,
        allow=["com/", "www.example.com/en/"],
        block=["example.com/en/", "net/es/", "net/fr/"],
        long_suffixes=url_reputation.LONG_SUFFIXES,
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth embedding."""
    table = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return ann_tree.nearest_neighbours(table, table.where(F.col("vec_id") % 100 == 0), k=10)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of embeddings at a cosine of 0.9 or more, and which one of each group to keep."""
    linked = embedding_dedup.link_near_vectors(read_table(spark, tables_dir, "embeddings"), threshold=0.9)
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def scored_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels; the rest is held out."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = toxicity.fit_labelled(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.DECISION).cast("int"))


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without runs of 20 words that occurred before."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = substring_dedup.drop_repeated_passages(docs, length=20, keep_layout=False)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def highest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 highest inner products of every hundredth embedding, in steps of 1/1024 a component."""
    finite = lambda x: ~F.isnan(x) & (F.abs(x) != float("inf"))
    steps = F.transform("embedding", lambda x: F.when(finite(x), F.floor(x.cast("double") * 1024)))
    table = read_table(spark, tables_dir, "embeddings").select("vec_id", steps.alias("weights"))
    return top_products.top_products(table, table.where(F.col("vec_id") % 100 == 0), k=10)


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer line up in each document."""
    docs = read_table(spark, tables_dir, "documents")
    return token_alignment.align_documents(docs, "byte_bpe_50k.json", "piece_bpe_32k.model").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
