"""Add expensive columns without re-evaluating them in downstream filters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Like ``withColumn``, but evaluate the expression only once per row.

    Predicate pushdown inlines a projected expression into the filter, so a parsed column would be
    parsed again for each predicate on it. Filters on a generator's output are not pushed down.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def with_non_null_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add ``expr`` as the column ``name`` and drop the rows where it is null."""
    return with_column_once(df, name, expr).filter(F.col(name).isNotNull())
