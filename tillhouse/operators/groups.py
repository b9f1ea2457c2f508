"""Helpers for reports whose groups are known in advance."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def add_placeholder_rows(
    df: DataFrame, column: str, values: Iterable[object]
) -> DataFrame:
    """Add one row per value, with all other columns null, so that grouping by ``column`` includes every value."""
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(column)
    )
    return df.unionByName(placeholders, allowMissingColumns=True)
