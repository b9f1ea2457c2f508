"""A transaction table partitioned by month, where each batch overwrites only the affected partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.feeds import TRANSACTION
from tillhouse.functions import dates, money
from tillhouse.plans.silver import stage_deduplicated_batch
from tillhouse.sources.deliveries import read_lines
from tillhouse.sources.tables import Table

PERIOD_COLUMN = "period"


def _with_period(transactions: DataFrame) -> DataFrame:
    has_valid_date = dates.leading_date("transaction_date").isNotNull()
    period = F.when(
        has_valid_date, F.substring_index("transaction_date", "-", 2)
    ).otherwise("undated")
    return transactions.withColumn(PERIOD_COLUMN, period)


def _rebalance_by_period(transactions: DataFrame) -> DataFrame:
    """Repartition by month, letting Spark split skewed months across multiple tasks."""
    return transactions.hint("rebalance", PERIOD_COLUMN)


def write_monthly(transactions: DataFrame, target: str) -> Table:
    """Overwrite ``target`` with the transactions, partitioned by ``period`` (``yyyy-MM`` or ``undated``)."""
    return Table(transactions.sparkSession, target).replace(
        _rebalance_by_period(_with_period(transactions)), PERIOD_COLUMN
    )


def refresh_months(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Upsert the transaction lines at ``source`` into the monthly table ``target``.

    A partition is rewritten if it receives a batch row or contains a row that the batch replaces. All
    affected partitions are committed atomically. Returns each month's row counts before and after,
    its total amount, and whether it was rewritten.
    """
    table = Table(spark, target)
    existing_rows = table.read()
    batch = stage_deduplicated_batch(table, read_lines(spark, source), TRANSACTION)
    batch.add_to_quarantine()
    incoming_rows = _with_period(batch.clean.read())
    replaced_rows = existing_rows.join(incoming_rows, "transaction_id", "left_semi")
    periods = (
        incoming_rows.select(PERIOD_COLUMN)
        .union(replaced_rows.select(PERIOD_COLUMN))
        .distinct()
    )
    affected_periods = {row[PERIOD_COLUMN] for row in periods.collect()}
    is_affected = F.col(PERIOD_COLUMN).isin(affected_periods)
    unchanged_rows = existing_rows.filter(is_affected).join(
        incoming_rows, "transaction_id", "left_anti"
    )
    table.replace_partitions(
        _rebalance_by_period(unchanged_rows.unionByName(incoming_rows)),
        affected_periods,
    )

    is_after_refresh = F.col("amount").isNotNull()
    return (
        existing_rows.select(PERIOD_COLUMN)
        .unionByName(
            table.read().select(PERIOD_COLUMN, "amount"), allowMissingColumns=True
        )
        .groupBy(PERIOD_COLUMN)
        .agg(
            F.count_if(~is_after_refresh).alias("rows_before"),
            F.count_if(is_after_refresh).alias("rows_after"),
            F.zeroifnull(money.total()).alias("total_amount"),
        )
        .withColumn("rewritten", is_affected)
        .withColumnRenamed(PERIOD_COLUMN, "month")
    )
