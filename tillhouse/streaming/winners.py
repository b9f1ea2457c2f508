"""Stateful operators that aggregate each key's top-ranked record and retract the records it supersedes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.streaming.runtime import batch_timestamp

CHAINED_AGGREGATE_SETTINGS = {
    # By default Spark rejects chained aggregations in update mode, which could drop updates as late or double-count
    # a key. They are safe here: there is no watermark, and each update replaces or retracts the previous one.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
    # collect_list falls back to sort-based aggregation at this many groups per task. The lists here are empty or short.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "32768",
}


def text_sort_key(*col_names: str) -> list[Column]:
    """Build a sort key that compares the string columns in order, by code point."""
    return list(map(F.col, col_names))


def inverted_number_sort_key(*cols: Column) -> list[Column]:
    """Build a sort key that compares the long integer columns in order, ranking smaller values higher."""
    return list(map(F.bitwise_not, cols))


def track_top_records(
    df: DataFrame, key_col: str, sort_key: Sequence[Column], *value_cols: Column | str
) -> DataFrame:
    """Emit each key's top-ranked record when a micro-batch changes it, with ``value_cols`` in a ``values`` struct.

    ``seen`` counts the key's records so far. If the key appeared in an earlier batch, ``first`` holds the values of
    a record from its first batch. Build ``sort_key`` with :func:`text_sort_key` or :func:`inverted_number_sort_key`.
    The state has one entry per key, and partial aggregation reduces a hot key's records before the shuffle.
    """
    # Break ties in favor of the record from the earliest batch.
    batch_priority = -F.unix_micros(batch_timestamp())
    # This aggregation sorts by key, and prepending a hash makes ids with a common prefix much faster to sort.
    prefixed_key = F.concat(
        F.right(F.hex(F.xxhash64(key_col)), F.lit(6)), F.lit(" "), key_col
    )
    rank_cols = {f"rank_{i}": col for i, col in enumerate(sort_key)}
    value_names = df.select(*value_cols).columns
    helper_cols = {"key": prefixed_key, "seniority": batch_priority, **rank_cols}
    candidates_df = df.withColumns(helper_cols).select(*helper_cols, *value_cols)
    # Keep the structs flat: each level of nesting adds overhead to every state entry and every step that copies it.
    state_df = candidates_df.groupBy("key").agg(
        F.max(F.struct(*rank_cols, *value_names, "seniority")).alias("best"),
        F.first(F.struct(*value_names, "seniority")).alias("first"),
        F.count("*").alias("seen"),
    )
    top_values, first_values = (
        F.struct(*[F.col(struct_col)[name].alias(name) for name in value_names])
        for struct_col in ("best", "first")
    )
    return state_df.filter(F.col("best.seniority") == batch_priority).select(
        "key",
        "seen",
        top_values.alias("values"),
        F.when(F.col("first.seniority") != batch_priority, first_values).alias("first"),
    )


def sum_top_records(
    top_records_df: DataFrame,
    group_by: Sequence[str],
    measures: Mapping[str, Column],
    counts: Column,
) -> DataFrame:
    """Sum ``measures`` per group over each key's current top record, where the ``counts`` predicate holds.

    ``top_records_df`` comes from :func:`track_top_records`; groups, measures and predicate are evaluated on its
    ``values`` fields. A key seen only once is added to its group's running sum and needs no other state. A key with
    duplicates keeps a history of its top records, which grows by at most one per batch: the latest is added to its
    group, and the previous one is retracted. The query must start in update mode, with
    :data:`CHAINED_AGGREGATE_SETTINGS`.
    """
    is_singleton = F.col("key").isNull()
    updates_df = top_records_df.withColumn(
        "key", F.when(F.col("seen") > 1, F.col("key"))
    ).select("*", "values.*")
    updates_df = updates_df.filter(~is_singleton | counts).withColumn(
        "group", F.when(is_singleton, F.struct(*group_by))
    )
    # Compute sums and histories in one aggregation, since each branch of a union would duplicate the upstream state.
    aggregated_df = updates_df.groupBy("key", "group").agg(
        F.count("*").alias("singles"),
        F.struct(
            *[F.sum(measure).alias(name) for name, measure in measures.items()]
        ).alias("sums"),
        F.sort_array(
            F.collect_list(F.when(~is_singleton, F.struct("seen", "values"))), asc=False
        ).alias("leaders"),
        F.min_by("first", "seen").alias("former_single"),
    )
    latest_two = F.array_compact(
        F.slice(F.concat("leaders.values", F.array("former_single")), 1, 2)
    )
    exploded_df = aggregated_df.select(
        "*", F.posexplode_outer(latest_two).alias("place", "leader")
    ).select("*", "leader.*")
    group_cols = {
        name: F.when(is_singleton, F.col("group")[name]).otherwise(F.col(name))
        for name in group_by
    }
    sign = F.when(F.col("place") == 0, 1).when(F.col("place") == 1, -1)

    def sum_measure(name: str) -> Column:
        singleton_sum = F.max_by(
            F.col("sums")[name], F.when(is_singleton, F.col("singles"))
        )
        return (
            F.zeroifnull(singleton_sum) + F.zeroifnull(F.sum(measures[name] * sign))
        ).alias(name)

    return (
        exploded_df.filter(is_singleton | counts)
        .withColumns(group_cols)
        .groupBy(*group_by)
        .agg(*map(sum_measure, measures))
    )
