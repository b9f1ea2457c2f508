"""Helpers for passing input rows through an operator without column name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import as_column
from tillhouse.operators.joins import Lookup
from tillhouse.operators.skew import build_hot_key_predicate


def packed(df: DataFrame, **extra_cols: Column | str) -> DataFrame:
    """Pack the input columns into a ``row`` struct so that ``extra_cols`` can be added without name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *[as_column(value).alias(name) for name, value in extra_cols.items()]
    )


def unpack_columns(df: DataFrame, *result_cols: str) -> DataFrame:
    """Select the packed columns followed by ``result_cols``, which replace input columns of the same name."""
    input_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *[F.col("row")[name].alias(name) for name in input_cols], *result_cols
    )


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def digest(content: Column) -> Column:
    """Return the first 128 bits of the SHA-256 hash, enough to make collisions negligible in any corpus."""
    return F.unhex(F.substring(F.sha2(content, 256), 1, 32))


def join_on_digest(lookup_df: DataFrame, df: DataFrame, how: str = "left") -> DataFrame:
    """Join on ``digest``, detecting hot keys from the lookup's ``copies`` column to avoid scanning the corpus."""
    lookup = Lookup(lookup_df, ["digest"])
    return lookup.attach(
        df,
        how,
        (
            None
            if lookup.is_small
            else build_hot_key_predicate(lookup.rows, ["digest"], "copies")
        ),
    )
