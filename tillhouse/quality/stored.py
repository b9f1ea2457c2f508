"""Column profiling and referential integrity checks for the stored transaction and profile tables."""

from collections.abc import Iterator, Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import money
from tillhouse.functions.text import is_non_empty
from tillhouse.operators.groups import add_placeholder_rows
from tillhouse.operators.sizing import repartition_by_keys
from tillhouse.session import ship_to_executors
from tillhouse.warehouse import spend_by_customer

ship_to_executors(__name__)

_MATCH_BUCKETS = ["no_id", "no_profile", "one_profile", "many_profiles"]


def _count_values_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count each column's values per Arrow batch, so a task never holds its whole partition in memory."""
    for batch in batches:
        for position, column in enumerate(batch.columns):
            values, counts = column.value_counts().flatten()
            positions = pa.repeat(pa.scalar(position, pa.int32()), len(values))
            yield pa.record_batch(
                {"position": positions, "value": values, "count": counts}
            )


def _value_counts(df: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``value``, including null, per string column ``position``."""
    partial_counts = df.mapInArrow(
        _count_values_per_batch, "position int, value string, count bigint"
    )
    return (
        repartition_by_keys(partial_counts, df, "position", "value")
        .groupBy("position", "value")
        .agg(F.sum("count").alias("count"))
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact null, empty and distinct counts, min/max and the most frequent value of each string column.

    A single pass per table counts each (column, value) pair; all metrics are derived from those counts.
    """
    value, count = F.col("value"), F.col("count")

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        columns = [column for column, dtype in df.dtypes if dtype == "string"]
        counts = add_placeholder_rows(
            _value_counts(df.select(*columns)), "position", range(len(columns))
        )
        most_frequent = F.min(
            F.when(value.isNotNull(), F.struct((-count).alias("negated_count"), value))
        )
        metrics = counts.groupBy("position").agg(
            F.zeroifnull(F.sum(count)).alias("row_count"),
            F.zeroifnull(F.sum(F.when(value.isNull(), count))).alias("null_count"),
            F.zeroifnull(F.sum(F.when(value == "", count))).alias("empty_count"),
            F.count(value).alias("distinct_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            F.zeroifnull(-most_frequent["negated_count"]).alias("top_count"),
        )
        column_name = F.get(F.lit(columns), F.col("position")).alias("column_name")
        return metrics.select(
            F.lit(name).alias("table_name"), column_name, *metrics.columns[1:]
        )

    return reduce(
        DataFrame.unionByName, [profile_table(name, df) for name, df in tables.items()]
    )


def reconcile_totals(profiles: DataFrame, transactions: DataFrame) -> DataFrame:
    """Reconcile the spending report's grand total with the transaction total.

    Transactions are bucketed by how many profile rows they match. ``reported_amount`` counts each
    transaction once per match, as the report does; ``true_amount`` counts it exactly once.
    """
    profile_counts = profiles.groupBy("customer_id").agg(F.count("*").alias("copies"))
    no_id, no_profile, one_profile, many_profiles = _MATCH_BUCKETS
    bucket = (
        F.when(F.col("customer_id").isNull(), no_id)
        .when(F.col("copies").isNull(), no_profile)
        .when(F.col("copies") == 1, one_profile)
        .otherwise(many_profiles)
    )
    customers = (
        spend_by_customer(transactions)
        .join(profile_counts, "customer_id", "left")
        .withColumn("bucket", bucket)
    )
    return (
        add_placeholder_rows(customers, "bucket", _MATCH_BUCKETS)
        .groupBy("bucket")
        .agg(
            F.sum("transactions").alias("transactions"),
            F.count("customer_id").alias("customers"),
            money.cents_to_amount(F.sum("cents")).alias("true_amount"),
            money.cents_to_amount(F.sum(F.col("cents") * F.col("copies"))).alias(
                "reported_amount"
            ),
        )
        .fillna(0)
    )


def _normalized_customer_id() -> Column:
    return F.ltrim(F.trim("customer_id"), F.lit("0"))


def find_orphan_customers(profiles: DataFrame, transactions: DataFrame) -> DataFrame:
    """Find customer ids with transactions but no profile, and suggest matches ignoring spaces and leading zeros."""
    profile_ids = profiles.select("customer_id").distinct()
    candidates = profile_ids.groupBy(_normalized_customer_id().alias("bare_id")).agg(
        F.min("customer_id").alias("likely_customer_id")
    )
    return (
        spend_by_customer(transactions.filter(is_non_empty("customer_id")))
        .join(profile_ids, "customer_id", "left_anti")
        .withColumn("bare_id", _normalized_customer_id())
        .join(candidates.filter(is_non_empty("bare_id")), "bare_id", "left")
        .select(
            "customer_id",
            "transactions",
            money.cents_to_amount("cents").alias("total_amount"),
            "likely_customer_id",
        )
    )
