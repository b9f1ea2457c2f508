"""Reconcile landed lines with the clean tables: which lines are loaded, and why the rest are excluded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.feeds import TRANSACTION, Feed
from tillhouse.functions import money
from tillhouse.sources.deliveries import data_lines, get_lineage_columns
from tillhouse.sources.tables import Table


def find_excluded_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return every data line that the standard load excludes, with its key and the reason.

    The reason is ``short``, ``superseded`` (by another line with the same key), or the validation error of
    the line retained by deduplication. The join key is file and line number, which avoids skew no matter
    how many duplicates a record key has.
    """
    deduplicated = feed.winners(lines)
    outcomes = deduplicated.select(
        *get_lineage_columns(lines),
        F.coalesce(feed.defect(), F.lit("loaded")).alias("outcome")
    )
    reason = F.when(feed.is_short(), "short").otherwise(
        F.coalesce("outcome", F.lit("superseded"))
    )
    return (
        data_lines(lines)
        .join(outcomes, get_lineage_columns(lines), "left")
        .select(
            *get_lineage_columns(lines),
            F.substring_index("line", ",", 1).alias(feed.key),
            reason.alias("reason"),
            "line"
        )
        .filter(F.col("reason") != "loaded")
    )


def publish_quarantine(lines: DataFrame, feed: Feed, target: str) -> DataFrame:
    """Overwrite the table ``target`` with the result of :func:`find_excluded_lines`, and return its rows."""
    return (
        Table(lines.sparkSession, target)
        .replace(find_excluded_lines(lines, feed))
        .read()
    )


def reconcile_files(raw_files: DataFrame, lines: DataFrame) -> DataFrame:
    """Count the short, superseded, rejected and loaded lines for each transaction file in ``raw_files``."""
    input_counts = (
        data_lines(lines)
        .groupBy("file_id")
        .agg(
            F.count("*").alias("data_lines"),
            F.count_if(TRANSACTION.is_short()).alias("short_lines"),
        )
    )
    loaded_amount = F.when(
        TRANSACTION.defect().isNull(), F.col("amount").try_cast("double")
    )
    load_stats = (
        TRANSACTION.winners(lines)
        .select("file_id", loaded_amount.alias("amount"))
        .groupBy("file_id")
        .agg(
            F.count("*").alias("winners"),
            F.count("amount").alias("loaded_lines"),
            money.total().alias("loaded_amount"),
        )
    )
    transaction_files = raw_files.filter(F.col("feed") == TRANSACTION.name).select(
        "file_id"
    )
    return (
        transaction_files.join(input_counts, "file_id", "left")
        .join(load_stats, "file_id", "left")
        .fillna(0)
        .select(
            "file_id",
            "data_lines",
            "short_lines",
            (F.col("data_lines") - F.col("short_lines") - F.col("winners")).alias(
                "superseded_lines"
            ),
            (F.col("winners") - F.col("loaded_lines")).alias("rejected_lines"),
            "loaded_lines",
            "loaded_amount",
        )
    )
