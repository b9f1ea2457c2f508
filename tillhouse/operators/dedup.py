"""Deduplication and top-N selection per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Columns = Sequence[Column | str]


def top_per_key(
    df: DataFrame, keys: Columns, order: Columns, limit: int, rank_col: str = "place"
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order``, with a 1-based row number in ``rank_col``.

    For limits up to 1000, Spark also applies the limit before the shuffle, so each task emits at most
    ``limit`` rows per key regardless of its input size.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col(rank_col) <= limit)


def keep_first(df: DataFrame, keys: Columns, order: Columns) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order``."""
    return top_per_key(df, keys, order, 1, "_place").drop("_place")


def descending(columns: Sequence[str]) -> list[Column]:
    """Return descending sort expressions with nulls last. Strings compare by code point."""
    return [F.desc_nulls_last(name) for name in columns]
