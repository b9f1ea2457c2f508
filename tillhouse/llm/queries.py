"""Queries that run each corpus operator over a full table with its production parameters.

The corpus directory contains ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``, each stored
as ``<name>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import recipe
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.near_duplicates import find_near_duplicates
from tillhouse.llm.pii import find_personal_data
from tillhouse.llm.quality import score_quality
from tillhouse.llm.recipe import read
from tillhouse.llm.repeats import remove_repeats
from tillhouse.llm.rows import text_bytes
from tillhouse.llm.search import quantize, find_top_inner_products
from tillhouse.llm.sharding import assign_shards, shard_for_key
from tillhouse.llm.tokens import count_tokens
from tillhouse.llm.urls import apply_url_rules


def _sha256(items: Column | str) -> Column:
    return F.sha2(F.array_join(items, ","), 256)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "documents").select("doc_id", "text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, along with its source's target."""
    return recipe.mix(read(spark, data_dir, "documents")).shares()


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out third of the labels."""
    documents = _read_texts(spark, data_dir)
    scored = score_quality(
        documents,
        recipe.train_quality_model(documents, read(spark, data_dir, "labels")),
    )
    predicted = (F.col("score") >= recipe.QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        recipe.is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, along with the matching rule."""
    verdicts = apply_url_rules(
        read(spark, data_dir, "pages").select("page_id", "url"),
        recipe.create_url_rules_df(spark),
    )
    return verdicts.drop("url")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, plus the shard it would be assigned if one more were added."""
    size = (F.length(text_bytes()).cast("long") + recipe.RECORD_OVERHEAD_BYTES).alias(
        "size"
    )
    checksum = F.crc32(text_bytes()).alias("text_crc32")
    records = _read_texts(spark, data_dir).select(
        "doc_id", size, checksum, F.lit("key").alias("law")
    )
    sharded = assign_shards(records, recipe.SHARD_WEIGHTS, ties=["text_crc32", "size"])
    return sharded.withColumn(
        "grown_shard", shard_for_key("doc_id", [*recipe.SHARD_WEIGHTS, 1.0])
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens and flag documents over the context limit, using the tokenizer in ``TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], recipe.TOKENIZER_FILE)
    counts = count_tokens(_read_texts(spark, data_dir), tokenizer_path)
    return counts.withColumn("over_limit", F.col("n_tokens") > recipe.CONTEXT_TOKENS)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours of every twentieth embedding, ranked by inner product after quantization."""
    vectors = read(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 64).alias("vector")
    )
    return find_top_inner_products(
        vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, identified by its smallest id."""
    return find_near_duplicates(_read_texts(spark, data_dir)).select(
        "doc_id", "class_id"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 400 bytes or more and return per-document removal counts and a digest of the remainder."""
    n_bytes = F.length(text_bytes()).cast("long")
    return remove_repeats(_read_texts(spark, data_dir), length=400).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PII spans in each document, with counts and a digest for the four most common kinds."""
    base_kinds = ("email", "ip", "card", "phone")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )

    return find_personal_data(_read_texts(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        _sha256(format_spans(filter_spans(*base_kinds))).alias("base_sha256"),
        F.array_join(format_spans("spans"), ",").alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word overlap with the benchmark, a summary of matched items and a contamination flag."""
    return find_contamination(
        _read_texts(spark, data_dir), read(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256("item_ids").alias("items_sha256"),
        "contaminated",
    )
