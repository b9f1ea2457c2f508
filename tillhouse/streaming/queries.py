"""Backfill the streaming jobs from a snapshot folder, stopping and restarting them after each batch."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.feeds import PROFILE, TRANSACTION
from tillhouse.sources import snapshot
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.tables import read_table
from tillhouse.streaming import alerts, layers, signups, totals
from tillhouse.streaming.replay import replay


def stream_raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each uploaded file exactly once and return line counts per file."""
    target = create_scratch_folder(spark, "raw").uri
    listing_df = snapshot.read(spark, data_dir, "raw_files")
    objects_df = snapshot.read(spark, data_dir, "source_objects")
    replay(
        lambda stream_df: layers.ingest_files(stream_df, target, listing_df), objects_df
    )
    return layers.count_landed_lines(read_table(spark, target))


def stream_silver_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the silver transaction table as lines arrive."""
    target = create_scratch_folder(spark, "transactions").uri
    lines_df = snapshot.read(spark, data_dir, "transaction_lines")
    replay(
        lambda stream_df: layers.maintain_clean_table(stream_df, TRANSACTION, target),
        lines_df,
    )
    return read_table(spark, target)


def stream_silver_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the silver profile table as lines arrive."""
    target = create_scratch_folder(spark, "profiles").uri
    lines_df = snapshot.read(spark, data_dir, "profile_lines")
    replay(
        lambda stream_df: layers.maintain_clean_table(stream_df, PROFILE, target),
        lines_df,
    )
    return read_table(spark, target)


def stream_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain totals per customer, retracting an amount when its record is superseded."""
    target = create_scratch_folder(spark, "totals").uri
    lines_df = snapshot.read(spark, data_dir, "transaction_lines")
    replay(
        lambda stream_df: totals.maintain_customer_totals(stream_df, target), lines_df
    )
    return read_table(spark, target).select(
        "customer_id", "transactions", "large_transactions", "total_amount"
    )


def stream_daily_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily spending totals per category, separating out late-arriving lines."""
    target = create_scratch_folder(spark, "totals").uri
    lines_df = snapshot.read(spark, data_dir, "transaction_lines")
    replay(
        lambda stream_df: totals.maintain_daily_category_totals(stream_df, target),
        lines_df,
    )
    return read_table(spark, target).select(
        "business_date", "category", "transactions", "total_amount"
    )


def stream_large_transaction_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert, with the customer's email, when a transaction is first seen with a large amount."""
    target = create_scratch_folder(spark, "alerts").uri
    lines_df = snapshot.read(spark, data_dir, "transaction_lines")
    email_lookup = alerts.build_email_lookup(snapshot.profiles(spark, data_dir))
    replay(
        lambda stream_df: alerts.alert_on_large_amounts(
            stream_df, email_lookup, target
        ),
        lines_df,
    )
    return read_table(spark, target)


def stream_spending_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect customers whose small transactions add up to a large amount within an hour."""
    target = create_scratch_folder(spark, "bursts").uri
    purchases_df = snapshot.transactions(spark, data_dir).select(
        "customer_id", "transaction_date", "amount"
    )
    replay(
        lambda stream_df: alerts.maintain_spending_bursts(stream_df, target),
        purchases_df,
    )
    return read_table(spark, target)


def stream_signup_purchase_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match incoming signups with purchases made in the first week after signup."""
    target = create_scratch_folder(spark, "matches").uri
    feed_dfs = [
        snapshot.read(spark, data_dir, name)
        for name in ("profile_lines", "transaction_lines")
    ]
    replay(
        lambda profiles_df, transactions_df: signups.match_first_week(
            profiles_df, transactions_df, target
        ),
        *feed_dfs
    )
    return signups.summarize_first_week(read_table(spark, target))
