"""CLI commands. Each function takes a SparkSession followed by string, integer, date or boolean arguments."""

from collections.abc import Callable
from pathlib import Path
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from tillhouse import catalog, schemas
from tillhouse.analytics import customers
from tillhouse.feeds import FEEDS, PROFILE, TRANSACTION
from tillhouse.plans import (
    backfill,
    daily,
    gold,
    headers,
    history,
    landing,
    mart,
    monthly,
    silver,
    totals,
    upkeep,
)
from tillhouse.plans.erasure import erase_inactive_customers
from tillhouse.plans.mirror import mirror_files
from tillhouse.quality import accounting
from tillhouse.sources import tables
from tillhouse.sources.deliveries import to_landed_lines, read_lines
from tillhouse.sources.folders import read_uploads
from tillhouse.sources.retention import find_unused_folders
from tillhouse.streaming import alerts, layers, signups
from tillhouse.streaming import totals as streamed_totals
from tillhouse.streaming.runtime import AVAILABLE_NOW, drain, read_stream

FeedName = Literal["profile", "transaction"]
StreamJob = Literal[
    "raw",
    "profiles",
    "transactions",
    "customer-totals",
    "category-totals",
    "large-alerts",
    "bursts",
    "signups",
]


def load_by_header(
    spark: SparkSession, feed: FeedName, source: str, target: str, strict: bool = False
) -> None:
    """Load a feed, taking each file's column order from its header."""
    headers.load_by_header(spark, source, target, FEEDS[feed], strict)


def quarantine(spark: SparkSession, feed: FeedName, source: str, target: str) -> None:
    """Overwrite ``target`` with the lines rejected by the standard load and their rejection reasons."""
    accounting.publish_quarantine(read_lines(spark, source), FEEDS[feed], target)


def profile_history(spark: SparkSession, source: str, target: str) -> None:
    """Merge the profile lines at ``source`` into the history table ``target``."""
    history.merge_into_history(read_lines(spark, source), target)


def spending_history(
    spark: SparkSession, profile_lines: str, transaction_lines: str, target: str
) -> None:
    """Backfill the spending report for every past day from two tables of landed lines, overwriting ``target``."""
    feed_dfs = [
        tables.read_table(spark, path, schemas.LINES_SCHEMA)
        for path in (profile_lines, transaction_lines)
    ]
    backfill.publish_spending_history(*feed_dfs, target)


def mirror(spark: SparkSession, zone: str, target: str) -> None:
    """Copy missing files from ``zone`` to the ``target`` folder, and fail if an existing file differs."""
    mismatched = mirror_files(spark, zone, target).filter("status = 'differs'")
    if count := mismatched.count():
        mismatched.show(truncate=False)
        raise SystemExit(f"{count} files in {target} differ")


def store_by_month(spark: SparkSession, transactions: str, target: str) -> None:
    """Overwrite ``target`` with the transactions, partitioned by month."""
    monthly.write_monthly(
        tables.read_table(spark, transactions, schemas.TRANSACTIONS_SCHEMA), target
    )


def spending(
    spark: SparkSession,
    profiles: str,
    transactions: str,
    target: str,
    sql_file: str = "",
) -> None:
    """Publish total spending per profile, using the built-in report or the query in ``sql_file``."""
    report_sql = (
        Path(sql_file).read_text(encoding="utf-8")
        if sql_file
        else gold.SPENDING_REPORT_SQL
    )
    gold.publish_spending(spark, profiles, transactions, target, report_sql)


def sql(spark: SparkSession, sql_file: str, target: str, *inputs: str) -> None:
    """Publish the result of a Spark SQL query. Reference each ``alias=table`` input as ``{alias}`` in the SQL."""
    aliases = dict(spec.split("=", 1) for spec in inputs)
    gold.publish_query(
        spark, Path(sql_file).read_text(encoding="utf-8"), target, **aliases
    )


def export(
    spark: SparkSession,
    kind: Literal["detail", "summaries"],
    profiles: str,
    transactions: str,
    target: str,
) -> None:
    """Overwrite an export: profiles joined to their transactions as Parquet, or one JSON summary per customer."""
    export_fn = (
        customers.export_transaction_detail
        if kind == "detail"
        else customers.export_summaries
    )
    transactions_df = tables.read_table(
        spark, transactions, schemas.TRANSACTIONS_SCHEMA
    )
    export_fn(
        tables.read_table(spark, profiles, schemas.PROFILES_SCHEMA),
        transactions_df,
        target,
    )


def query(
    spark: SparkSession, name: str, snapshot: str, target: str = "", rows: int = 20
) -> None:
    """Run a named query on a snapshot folder, and publish the result to ``target`` or print its first rows."""
    queries = catalog.queries()
    if name not in queries:
        raise SystemExit(f"there is no query {name!r}; 'tillhouse list' names them all")
    result = queries[name](spark, snapshot)
    if target:
        tables.Table(spark, target).replace(result)
    else:
        result.show(rows)


def show(spark: SparkSession, table: str, rows: int = 20) -> None:
    """Print the first rows of a table."""
    tables.read_table(spark, table).show(rows)


def folders(
    spark: SparkSession, table: str, unused: bool = False, keep_versions: int = 7
) -> None:
    """Print a table's data folders or, with ``unused``, the folders that no recent version references."""
    source_table = tables.Table(spark, table)
    for folder in (
        find_unused_folders(source_table, keep_versions)
        if unused
        else source_table.plain_folders()
    ):
        print(folder)


def compact(spark: SparkSession, table: str) -> None:
    """Compact a table into evenly sized files, consolidating its appends and merges."""
    tables.Table(spark, table).compact()


def stream(
    spark: SparkSession,
    job: StreamJob,
    inbox: str,
    target: str,
    profiles: str = "",
    every: str = "",
    parquet: bool = False,
) -> None:
    """Run a streaming job on the files that arrive in ``inbox``.

    Inputs are raw text files or, with ``parquet``, a table's part files; bursts always reads part files
    of a transaction table. The job processes the available data and stops, unless ``every`` sets a trigger
    interval such as "1 minute". ``profiles`` is the profile table for large-alerts and the profile inbox
    for signups.
    """
    if job in ("large-alerts", "signups") and not profiles:
        raise SystemExit(f"the job {job} needs --profiles")
    options = {
        "target": target,
        "trigger": {"processingTime": every} if every else AVAILABLE_NOW,
    }

    def read_file_stream() -> DataFrame:
        return (
            read_stream(spark, inbox, schemas.SOURCE_OBJECTS_SCHEMA)
            if parquet
            else read_uploads(spark, inbox)
        )

    def read_line_stream(folder: str = inbox) -> DataFrame:
        return (
            read_stream(spark, folder, schemas.LINES_SCHEMA)
            if parquet
            else to_landed_lines(read_uploads(spark, folder))
        )

    job_launchers = {
        "raw": lambda: layers.ingest_files(read_file_stream(), **options),
        "profiles": lambda: layers.maintain_clean_table(
            read_line_stream(), PROFILE, **options
        ),
        "transactions": lambda: layers.maintain_clean_table(
            read_line_stream(), TRANSACTION, **options
        ),
        "customer-totals": lambda: streamed_totals.maintain_customer_totals(
            read_line_stream(), **options
        ),
        "category-totals": lambda: streamed_totals.maintain_daily_category_totals(
            read_line_stream(), **options
        ),
        "large-alerts": lambda: alerts.alert_on_large_amounts(
            read_line_stream(),
            alerts.build_email_lookup(
                tables.read_table(spark, profiles, schemas.PROFILES_SCHEMA)
            ),
            **options,
        ),
        "bursts": lambda: alerts.maintain_spending_bursts(
            read_stream(spark, inbox, schemas.TRANSACTIONS_SCHEMA), **options
        ),
        "signups": lambda: signups.match_first_week(
            read_line_stream(profiles), read_line_stream(), **options
        ),
    }
    drain(job_launchers[job]())


COMMANDS: dict[str, Callable[..., object]] = {
    "daily": daily.run_daily,
    "land": landing.land_files,
    "mirror": mirror,
    "load-profiles": silver.load_profiles,
    "append-profiles": silver.append_profiles,
    "load-transactions": silver.load_transactions,
    "load-all-transactions": silver.load_all_transactions,
    "load-latest-transactions": silver.load_latest_transactions,
    "load-by-header": load_by_header,
    "quarantine": quarantine,
    "spending": spending,
    "totals": gold.publish_totals,
    "sql": sql,
    "export": export,
    "publish": mart.publish_warehouse,
    "star-schema": mart.publish_star_schema,
    "spending-history": spending_history,
    "upsert-profiles": upkeep.upsert_profiles,
    "upsert-transactions": upkeep.upsert_transactions,
    "compact-profiles": upkeep.compact_profiles,
    "profile-history": profile_history,
    "update-customer-totals": totals.update_customer_totals,
    "store-by-month": store_by_month,
    "refresh-months": monthly.refresh_months,
    "erase-inactive": erase_inactive_customers,
    "stream": stream,
    "query": query,
    "adopt": tables.adopt,
    "show": show,
    "folders": folders,
    "compact": compact,
}
