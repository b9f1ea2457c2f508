"""Apply change sets (upserts and deletes) to keyed rows.

A change set has the target's columns plus ``action``. Its rows replace all existing rows with the
same key, using null-safe equality. The action ``'deleted'`` is a tombstone that removes the key.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_null_safe

ACTION = "action"
DELETED = "deleted"


def mark_deletes(df: DataFrame, condition: Column) -> DataFrame:
    """Build a change set that deletes the keys of rows matching ``condition`` and upserts the other rows."""
    return df.withColumn(ACTION, F.when(condition, DELETED))


def drop_deletes(changes: DataFrame) -> DataFrame:
    return changes.filter(~F.col(ACTION).eqNullSafe(DELETED))


def merge_change_sets(
    change_sets: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Merge change sets, keeping each key's rows from the latest set that contains it."""
    if len(change_sets) == 1:
        return change_sets[0]
    numbered = [
        changes.withColumn("_number", F.lit(index))
        for index, changes in enumerate(change_sets)
    ]
    recency_rank = F.rank().over(Window.partitionBy(*keys).orderBy(F.desc("_number")))
    ranked = reduce(DataFrame.unionByName, numbered).withColumn(
        "_recency", recency_rank
    )
    return ranked.filter(F.col("_recency") == 1).drop("_number", "_recency")


def apply_changes(df: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply one change set to ``df``. Unchanged rows have a null action."""
    unchanged = join_null_safe(df, changes.select(*keys), keys, "left_anti")
    return unchanged.unionByName(drop_deletes(changes), allowMissingColumns=True)
