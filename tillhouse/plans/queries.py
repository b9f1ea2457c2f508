"""Run the loads against a snapshot folder. Each writes its tables to scratch space and returns their rows."""

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.feeds import DATE_PARTS, TRANSACTION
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
from tillhouse.sources import deliveries, snapshot
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.tables import read_table
from tillhouse.warehouse import spend_by_customer


def source_file_line_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data lines of the source files with their lineage columns."""
    return deliveries.scan_lines(spark, snapshot.location(data_dir, "source_objects"))


def raw_landing_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the source files into the raw zone, rejecting names that already exist."""
    source = snapshot.location(data_dir, "source_objects")
    listing = snapshot.read(spark, data_dir, "raw_files")
    results = landing.land_files(
        spark, source, create_scratch_folder(spark, "raw").uri, listing
    )
    return results.select("object_name", "status", "size_bytes", "sha256")


def silver_profile_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the clean profile table with each customer's latest record, if it is valid."""
    source = snapshot.location(data_dir, "profile_lines")
    return silver.load_profiles(
        spark, source, create_scratch_folder(spark, "profiles").uri
    )


def silver_profile_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one batch of clean profiles to the existing table."""
    target = snapshot.create_writable_copy(spark, data_dir, "stored_profiles")
    return silver.append_profiles(
        spark, snapshot.location(data_dir, "profile_lines"), target
    )


def silver_transactions_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the clean transaction table with one validated and cleaned row per id."""
    source = snapshot.location(data_dir, "transaction_lines")
    return silver.load_transactions(
        spark, source, create_scratch_folder(spark, "transactions").uri
    )


def silver_transactions_newest_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the clean transaction table, keeping the record with the latest date for each id."""
    source = snapshot.location(data_dir, "transaction_lines")
    target = create_scratch_folder(spark, "transactions").uri
    return silver.load_transactions(spark, source, target, decide_by="transaction_date")


def silver_transactions_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the clean transaction table by column name, handling files with reordered columns or no header."""
    source = snapshot.location(data_dir, "transaction_lines")
    target = create_scratch_folder(spark, "transactions").uri
    return headers.load_by_header(spark, source, target, TRANSACTION)


def silver_transactions_all_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every valid transaction line, duplicates included."""
    source = snapshot.location(data_dir, "transaction_lines")
    return silver.load_all_transactions(
        spark, source, create_scratch_folder(spark, "transactions").uri
    )


def silver_latest_transaction_per_customer(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Load each customer's most recent transaction."""
    source = snapshot.location(data_dir, "transaction_lines")
    return silver.load_latest_transactions(
        spark, source, create_scratch_folder(spark, "latest").uri
    )


def gold_customer_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every stored profile with its total spending, sorted by spending in descending order."""
    return gold.publish_spending(
        spark,
        snapshot.location(data_dir, "stored_profiles"),
        snapshot.location(data_dir, "stored_transactions"),
        create_scratch_folder(spark, "spending").uri,
    )


def gold_total_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the total amount per customer id."""
    transactions = snapshot.location(data_dir, "stored_transactions")
    return gold.publish_totals(
        spark, transactions, "customer_id", create_scratch_folder(spark, "totals").uri
    )


def gold_total_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the total amount per category."""
    transactions = snapshot.location(data_dir, "stored_transactions")
    return gold.publish_totals(
        spark, transactions, "category", create_scratch_folder(spark, "totals").uri
    )


def daily_layers_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run today's pipeline end to end, from the source files to the spending report."""
    source = snapshot.location(data_dir, "source_objects")
    run = daily.run_daily(
        spark, source, create_scratch_folder(spark, "daily").uri, date.today()
    )
    return read_table(spark, run.spending)


def daily_layers_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed lines through the silver layer, then resume the run to completion."""
    source = daily.LandedLines(
        snapshot.location(data_dir, "profile_lines"),
        snapshot.location(data_dir, "transaction_lines"),
    )
    target = create_scratch_folder(spark, "daily").uri
    today = date.today()
    daily.run_daily(spark, source, target, today, stop_after="silver")
    run = daily.run_daily(spark, source, target, today)
    counts = spend_by_customer(read_table(spark, run.transactions))
    spending = (
        read_table(spark, run.spending)
        .join(counts, "customer_id", "left")
        .fillna({"transactions": 0})
    )
    return spending.select("customer_id", "email", "transactions", "total_spending")


def transactions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed transactions and corrections into the existing table."""
    target = snapshot.create_writable_copy(spark, data_dir, "stored_transactions")
    return upkeep.upsert_transactions(
        spark, snapshot.location(data_dir, "transaction_lines"), target
    )


def profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed profiles into the existing table, ignoring stale updates."""
    target = snapshot.create_writable_copy(spark, data_dir, "stored_profiles")
    return upkeep.upsert_profiles(
        spark, snapshot.location(data_dir, "profile_lines"), target
    ).drop(*DATE_PARTS)


def profile_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the appended profile table to one row per customer."""
    return upkeep.compact_profiles(
        spark, snapshot.create_writable_copy(spark, data_dir, "stored_profiles")
    )


def profile_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of names and emails from the earlier deliveries, then merge in the later ones."""
    lines = snapshot.read(spark, data_dir, "profile_lines")
    target = create_scratch_folder(spark, "history").uri
    is_first_batch = deliveries.arrival_period(lines, "landed_at", 2) == 0
    history.merge_into_history(lines.filter(is_first_batch), target)
    return history.merge_into_history(lines.filter(~is_first_batch), target)


def customer_totals_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the customer totals, then update them incrementally from the landed batch."""
    return totals.update_customer_totals(
        spark,
        snapshot.location(data_dir, "transaction_lines"),
        snapshot.create_writable_copy(spark, data_dir, "stored_transactions"),
        create_scratch_folder(spark, "totals").uri,
    )


def monthly_partition_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the transactions by month, then rewrite the partitions affected by the landed batch."""
    target = create_scratch_folder(spark, "monthly").uri
    monthly.write_monthly(snapshot.transactions(spark, data_dir), target)
    return monthly.refresh_months(
        spark, snapshot.location(data_dir, "transaction_lines"), target
    )


def warehouse_catalog_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the clean tables and reports to a new catalog database and return their column statistics."""
    database = f"tillhouse_{uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {database} LOCATION {{folder}}",
        folder=create_scratch_folder(spark, "database").uri,
    )
    table_paths = [
        snapshot.location(data_dir, name)
        for name in ("stored_profiles", "stored_transactions")
    ]
    return mart.publish_warehouse(spark, *table_paths, database)


def sales_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales mart and return the facts joined to the customer, category and date dimensions."""
    table_paths = [
        snapshot.location(data_dir, name)
        for name in ("stored_profiles", "stored_transactions")
    ]
    return mart.publish_star_schema(
        spark, *table_paths, create_scratch_folder(spark, "mart").uri
    )


def spending_report_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily spending report from the landed lines, collapsing unchanged days into validity periods."""
    feed_lines = [
        snapshot.read(spark, data_dir, name)
        for name in ("profile_lines", "transaction_lines")
    ]
    return backfill.publish_spending_history(
        *feed_lines, create_scratch_folder(spark, "backfill").uri
    )


def inactive_customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase customers last active before 2024 from the landed lines and stored tables, and log the erasures."""
    table_names = (
        "stored_profiles",
        "stored_transactions",
        "profile_lines",
        "transaction_lines",
    )
    table_paths = [
        snapshot.create_writable_copy(spark, data_dir, name) for name in table_names
    ]
    return erase_inactive_customers(
        spark,
        *table_paths,
        create_scratch_folder(spark, "erasures").uri,
        date(2024, 1, 1),
    )
