"""Detect hot keys: keys with too many rows for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.session import shuffle_partitions

HOT_KEY_ROWS_SETTING = "spark.tillhouse.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000

# A key needs no splitting if this many keys of its size would fit in an average-sized partition.
_KEYS_PER_TASK = 8

# Expected number of sampled rows for a key at the hot key threshold.
_SAMPLES_PER_HOT_KEY = 50


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the minimum row count for a key to be considered hot."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def build_hot_key_predicate(
    df: DataFrame, keys: Sequence[str], counts: str | None = None
) -> Column:
    """Build a predicate on the ``keys`` columns that matches the hot keys of ``df``.

    Row counts per key are estimated by sampling the key columns in one pass, or summed from the ``counts`` column.
    The result only determines which keys are split across tasks. Every row is processed either way.
    """
    threshold = get_hot_key_threshold(df.sparkSession)
    fraction = 1.0 if counts else min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    # Leave a single string key unhashed so the predicate can be pushed down to the scan.
    is_string_key = df.select(*keys).dtypes == [(keys[0], "string")]
    key_expr = F.col(keys[0]) if is_string_key else F.xxhash64(*keys)
    weighted_keys = df.select(
        key_expr.alias("key"), (F.col(counts) if counts else F.lit(1)).alias("rows")
    )
    key_counts = (
        weighted_keys.sample(fraction, seed=0)
        .groupBy("key")
        .agg(F.sum("rows").alias("rows"))
    )
    candidates = key_counts.filter(F.col("rows") >= threshold * fraction).orderBy(
        F.desc("rows")
    )
    hot_keys = {
        row.key
        for row in candidates.take(_KEYS_PER_TASK * shuffle_partitions(df.sparkSession))
    }
    is_hot = (
        key_expr.isin(sorted(hot_keys - {None})) if hot_keys - {None} else F.lit(False)
    )
    return (
        key_expr.isNull() | is_hot
        if None in hot_keys
        else key_expr.isNotNull() & is_hot
    )
