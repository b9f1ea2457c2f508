"""Maintain totals incrementally from a transaction table's changes, avoiding a full recompute."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import money
from tillhouse.operators.changes import mark_deletes, drop_deletes
from tillhouse.plans.upkeep import upsert_transactions
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Table

_MEASURES = ("transactions", "large_transactions", "cents")


def signed_measures(sign: Column | int = 1) -> dict[str, Column]:
    """Return a row's contribution to each of its group's totals. A negative ``sign`` retracts it."""
    return {
        "transactions": F.lit(sign),
        "large_transactions": F.when(money.is_large("amount"), sign).otherwise(0),
        "cents": money.cents() * sign,
    }


def compute_contributions(
    df: DataFrame, group_by: Sequence[str], sign: Column | int
) -> DataFrame:
    """Select the grouping columns and :func:`signed_measures` for each row."""
    return df.select(
        *group_by,
        *[measure.alias(name) for name, measure in signed_measures(sign).items()]
    )


def sum_contributions(group_by: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Sum contributions and existing totals by group."""
    combined = reduce(
        DataFrame.unionByName, [df.select(*group_by, *_MEASURES) for df in dfs]
    )
    sums = combined.groupBy(*group_by).agg(
        *[F.sum(name).alias(name) for name in _MEASURES]
    )
    return sums.withColumn("total_amount", money.cents_to_amount("cents"))


def refresh_totals(source: Table, totals: Table, group_by: Sequence[str]) -> Table:
    """Incrementally refresh ``totals`` from ``source``, which can be any table with an ``amount`` column.

    The totals record the last processed source version. Rows merged since then are added, the rows
    they superseded are retracted, and only the affected groups are written, so an interrupted run
    never causes double counting. If the source was rewritten, the totals are fully recomputed.
    """
    processed_version = totals.version.progress.get(source.root.uri, 0)
    if source.exists() and processed_version == source.version.number:
        return totals
    progress = {source.root.uri: source.version.number}
    changes = source.changes_since(processed_version)
    if changes is None:
        return totals.replace(
            sum_contributions(
                group_by, compute_contributions(source.read(), group_by, 1)
            ),
            progress=progress,
        )

    superseded_rows = source.read(
        processed_version, among=changes.select(*source.version.key)
    )
    additions = compute_contributions(drop_deletes(changes), group_by, 1)
    retractions = compute_contributions(superseded_rows, group_by, -1)
    deltas = materialize(sum_contributions(group_by, additions, retractions))
    affected_totals = totals.read(among=deltas.select(*group_by))
    totals.merge(
        mark_deletes(
            sum_contributions(group_by, affected_totals, deltas),
            F.col("transactions") == 0,
        ),
        group_by,
        progress,
    )
    return totals


def update_customer_totals(
    spark: SparkSession, source: str, transactions: str, target: str
) -> DataFrame:
    """Upsert the lines at ``source`` into ``transactions`` and propagate the changes to the totals at ``target``.

    Missing or stale totals are refreshed first. Returns each customer's total before and after the
    batch; a correction may have reassigned all of a customer's transactions to another customer.
    """
    totals = Table(spark, target)
    totals_before = refresh_totals(
        Table(spark, transactions), totals, ["customer_id"]
    ).read()
    upsert_transactions(spark, source, transactions)
    totals_after = refresh_totals(
        Table(spark, transactions), totals, ["customer_id"]
    ).read()

    previous_totals = totals_before.select(
        "customer_id", F.col("total_amount").alias("previous_total")
    )
    return (
        previous_totals.unionByName(totals_after, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(
            F.max("previous_total").alias("previous_total"),
            F.max("total_amount").alias("total_amount"),
            F.zeroifnull(F.max("transactions")).alias("transactions"),
        )
    )
