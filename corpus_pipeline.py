"""Build training shards from raw documents: quality filtering, deduplication, decontamination, mixing and sharding.

Each stage takes the Spark session, the output of the previous stage, and the corpus directory containing the
``labels`` and ``benchmark`` tables. All stages but the last preserve the input columns, regardless of their
names. Every stage processes long texts without truncation and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import decontamination, near_duplicates, quality, recipe, sharding
from tillhouse.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the line-level quality classifier.

    Null and blank texts are dropped; scores equal to the threshold are kept. The filter depends only on the
    text, so duplicate rows get the same result and nulls in other columns have no effect.
    """
    model = recipe.train_quality_model(docs, recipe.read(spark, sf_dir, "labels"))
    return quality.filter_by_quality(docs, model, recipe.QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID (nulls last) in each cluster of exact and near duplicates.

    Duplicate rows are reduced to one. Null and empty texts are treated as duplicates of each other.
    """
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with the benchmark.

    Null and empty texts are kept. The filter depends only on the text, so duplicate rows get the same result.
    """
    return decontamination.remove_contaminated(
        docs, recipe.read(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the source mix, returning zero, one or two copies of each.

    Null is treated as a separate source. Null and empty texts use no budget, and duplicate rows are sampled equally.
    """
    return recipe.mix(docs).apply(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, replacing any existing columns with those names.

    Rows with the same ID (including null) get distinct slots in the same shard. Null and empty texts are kept.
    """
    return sharding.assign_shards(docs, recipe.SHARD_WEIGHTS, ties=["text"])


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared scratch directory."""
    docs = recipe.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
