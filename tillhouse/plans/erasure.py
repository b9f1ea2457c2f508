"""Erase long-inactive customers from the raw zone and the warehouse while preserving sales totals.

Inactivity is derived from all four tables, so recomputing it after a partial erasure would give a different result.
The customer list is therefore persisted first. Each table then commits a checkpoint together with its new rows.
"""

import logging
from collections.abc import Callable, Iterable
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.feeds import PROFILE, TRANSACTION, Feed
from tillhouse.functions import money
from tillhouse.functions.dates import leading_date
from tillhouse.operators.joins import Lookup
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import Table

_log = logging.getLogger(__name__)


def _field(name: str, feed: Feed | None) -> Column:
    """Return the named column or, given a feed, that field of a raw line, including headers and short lines."""
    return (
        F.split_part("line", F.lit(","), F.lit(feed.fields.index(name) + 1))
        if feed
        else F.col(name)
    )


def _customer(feed: Feed | None = None) -> Column:
    """Normalize the customer id by trimming spaces and leading zeros. An empty result becomes null."""
    return F.nullif(F.ltrim(F.trim(_field("customer_id", feed)), F.lit("0")), F.lit(""))


def find_inactive_customers(
    profiles: DataFrame,
    transactions: DataFrame,
    profile_lines: DataFrame,
    transaction_lines: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Return customers whose last activity across all four tables is before ``cutoff``, with row counts per table.

    Customers with no valid date are excluded because they are not known to be inactive.
    """
    sources = {
        "profiles_deleted": (profiles, None, "signup_date"),
        "profile_lines_deleted": (profile_lines, PROFILE, "signup_date"),
        "transaction_lines_deleted": (
            transaction_lines,
            TRANSACTION,
            "transaction_date",
        ),
        "transactions_detached": (transactions, None, "transaction_date"),
    }
    activity_dfs = [
        rows.select(
            _customer(feed).alias("customer_id"),
            leading_date(_field(date_col, feed)).alias("day"),
            F.lit(counter).alias("counter"),
            (F.col("amount") if rows is transactions else F.lit(0.0)).alias("amount"),
        )
        for counter, (rows, feed, date_col) in sources.items()
    ]
    by_customer = reduce(DataFrame.union, activity_dfs).groupBy("customer_id")
    return by_customer.agg(
        F.max("day").alias("last_active"),
        *[
            F.count_if(F.col("counter") == counter).alias(counter)
            for counter in sources
        ],
        money.total().alias("detached_amount"),
    ).filter(F.col("customer_id").isNotNull() & (F.col("last_active") < cutoff))


def _delete_customer_rows(
    rows: DataFrame, erased: Lookup, feed: Feed | None = None
) -> DataFrame:
    return erased.attach(
        rows.withColumn("_customer", _customer(feed)), "left_anti"
    ).select(rows.columns)


def _nullify_customer_ids(rows: DataFrame, erased: Lookup) -> DataFrame:
    flagged = erased.attach(rows.withColumn("_customer", _customer()))
    masked_id = F.when(F.col("_is_erased").isNull(), F.col("customer_id"))
    return flagged.withColumn("customer_id", masked_id).select(rows.columns)


def _find_superseded_folders(tables: Iterable[Table]) -> list[str]:
    """Return the folders referenced only by earlier table versions, including adopted folders."""
    previous, current = set(), set()
    for table in tables:
        current.update(table.version.folders, table.version.change_sets)
        for version in table.history(table.version.number):
            previous.update(version.folders, version.change_sets)
    return sorted(previous - current)


def erase_inactive_customers(
    spark: SparkSession,
    profiles: str,
    transactions: str,
    profile_lines: str,
    transaction_lines: str,
    log: str,
    cutoff: date,
) -> DataFrame:
    """Erase customers last active before ``cutoff`` from all four tables, and append an audit row for each to ``log``.

    Their profiles and landed lines are deleted, and the customer id on their stored transactions is set to null.
    Returns the rows appended to the log. If interrupted, rerun before the next load to resume the same erasure.

    Earlier table versions become unreadable, but their files are not removed here. The folders that the
    retention job must delete are listed in ``<log>/_purge/<number>.txt``. Quarantines, reports and exports
    are separate tables and are not modified.
    """
    tables = [
        Table(spark, name)
        for name in (profiles, transactions, profile_lines, transaction_lines)
    ]
    transforms = [
        _delete_customer_rows,
        _nullify_customer_ids,
        partial(_delete_customer_rows, feed=PROFILE),
        partial(_delete_customer_rows, feed=TRANSACTION),
    ]
    audit_log = Table(spark, log)
    erasure_plan = audit_log.side_table("decision")
    if not erasure_plan.exists() or audit_log.has_reached(
        {erasure_plan.root.uri: erasure_plan.version.number}
    ):
        erasure_plan.replace(
            find_inactive_customers(*[table.read() for table in tables], cutoff)
        )
    customers = erasure_plan.read()
    checkpoint = {erasure_plan.root.uri: erasure_plan.version.number}
    if customers.isEmpty():
        return audit_log.append(customers, checkpoint)

    erasure_flags = customers.select(
        F.col("customer_id").alias("_customer"), F.lit(True).alias("_is_erased")
    )
    erased = Lookup(erasure_flags, ["_customer"])

    def apply_erasure(
        table: Table, transform: Callable[[DataFrame, Lookup], DataFrame]
    ) -> None:
        if not table.has_reached(checkpoint):
            table.replace(
                transform(table.read(), erased), table.version.partition_by, checkpoint
            )

    run_concurrently(
        spark,
        *[
            partial(apply_erasure, table, transform)
            for table, transform in zip(tables, transforms)
        ],
    )
    purge_list = audit_log.root / f"_purge/{erasure_plan.version.number}.txt"
    if not purge_list.exists():
        purge_list.create_text(
            "".join(f"{folder}\n" for folder in _find_superseded_folders(tables))
        )
    _log.warning(
        "erased rows stay on disk until the folders listed in %s are deleted",
        purge_list.uri,
    )
    return audit_log.append(customers, checkpoint)
