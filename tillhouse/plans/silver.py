"""The silver layer: load raw lines into the clean profile and transaction tables.

Deduplication runs before validation, so a key is dropped if its top-ranked line is invalid, even when
a lower-ranked duplicate is valid. Malformed lines go to the target's ``quarantine`` side table;
with ``strict`` they fail the load before anything is committed.

A load scans and shuffles its input once, and writes clean rows and malformed lines in a single pass.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.feeds import PROFILE, REASON_SHORT, TRANSACTION, Feed, quarantine_columns
from tillhouse.functions.dates import parse_unpadded_timestamp
from tillhouse.operators.columns import with_column_once
from tillhouse.operators.dedup import Columns, descending, keep_first
from tillhouse.sources.deliveries import get_lineage_columns, read_lines
from tillhouse.sources.files import Files
from tillhouse.sources.tables import Table


class UnreadableLinesError(ValueError):
    """Raised when a strict load encounters a line that would otherwise be quarantined."""


@dataclass(frozen=True)
class StagedBatch:
    """The output of a load for ``table``, written to staging but not yet visible to readers."""

    table: Table
    clean: Files
    unreadable: Files

    def replace(self) -> DataFrame:
        """Overwrite the table and its quarantine with this batch, and return the table's rows."""
        self.table.replace(self.clean)
        self.table.side_table("quarantine").replace(self.unreadable)
        return self.table.read()

    def add_to_quarantine(self) -> None:
        """Append the malformed lines to the quarantine table, skipping any already present."""
        quarantine = self.table.side_table("quarantine")
        is_first_write = not quarantine.exists()
        quarantine.append(
            self.unreadable
            if is_first_write
            else self.unreadable.read().subtract(quarantine.read())
        )


def _deduplicate_eligible_lines(
    parsed: DataFrame, key: str, order_by: Columns, is_eligible: Column
) -> DataFrame:
    """Keep the first eligible line per key. Ineligible lines each form their own group, so all are retained."""
    return keep_first(
        parsed,
        [
            key,
            *[
                F.when(~is_eligible, F.col(name))
                for name in get_lineage_columns(parsed)
            ],
        ],
        order_by,
    )


def _stage_batch(
    table: Table, parsed: DataFrame, feed: Feed, rejection_reason: Column, strict: bool
) -> StagedBatch:
    validated = with_column_once(
        parsed,
        "reason",
        F.when(feed.is_complete(), rejection_reason).otherwise(REASON_SHORT),
    )
    is_clean = F.col("reason").isNull()
    clean_cols = feed.clean_columns(is_clean)
    quarantine_cols = quarantine_columns(parsed, F.col("reason"), feed.rejoined())
    outcomes = validated.filter(
        is_clean | F.col("reason").isin(REASON_SHORT, *feed.unreadable)
    ).select(
        *clean_cols.values(),
        *[
            F.when(~is_clean, value).alias(name)
            for name, value in quarantine_cols.items()
        ],
        F.when(is_clean, "clean").otherwise("unreadable").alias("outcome"),
    )
    staged_files = table.stage(outcomes, partition_by="outcome")
    batch = StagedBatch(
        table,
        staged_files.partitions("clean").select(clean_cols),
        staged_files.partitions("unreadable").select(quarantine_cols),
    )
    if strict and batch.unreadable.folders:
        file, line_no, reason, _ = batch.unreadable.read().first()
        raise UnreadableLinesError(
            f"line {line_no} of file {file}: {reason}; all are in {batch.unreadable.folders[0]}"
        )
    return batch


def stage_deduplicated_batch(
    table: Table, lines: DataFrame, feed: Feed, strict: bool = False
) -> StagedBatch:
    """Keep the top-ranked line for each key, then validate and stage the result."""
    deduplicated = _deduplicate_eligible_lines(
        feed.parsed(lines), feed.key, feed.ranking(lines), feed.is_complete()
    )
    return _stage_batch(table, deduplicated, feed, feed.defect(), strict)


def load_feed(
    lines: DataFrame, feed: Feed, target: str, strict: bool = False
) -> DataFrame:
    """Overwrite the table ``target`` with one clean row per key, and return its rows."""
    return stage_deduplicated_batch(
        Table(lines.sparkSession, target), lines, feed, strict
    ).replace()


def load_profiles(
    spark: SparkSession, source: str, target: str, strict: bool = False
) -> DataFrame:
    """Load each customer's latest profile, unless its email is ``null`` or its date doesn't have three parts."""
    return load_feed(read_lines(spark, source), PROFILE, target, strict)


def load_transactions(
    spark: SparkSession,
    source: str,
    target: str,
    decide_by: str = "category",
    strict: bool = False,
) -> DataFrame:
    """Load one row per transaction id: the record with the greatest raw ``decide_by`` value, if it is valid."""
    return load_feed(
        read_lines(spark, source), TRANSACTION.decided_by(decide_by), target, strict
    )


def load_all_transactions(
    spark: SparkSession, source: str, target: str, strict: bool = False
) -> DataFrame:
    """Load every valid transaction line, including duplicates. No shuffle is required."""
    parsed = TRANSACTION.parsed(read_lines(spark, source))
    return _stage_batch(
        Table(spark, target), parsed, TRANSACTION, TRANSACTION.defect(), strict
    ).replace()


def load_latest_transactions(
    spark: SparkSession, source: str, target: str, strict: bool = False
) -> DataFrame:
    """Load each customer's most recent transaction by parsed timestamp, breaking ties by the smallest id."""
    lines = read_lines(spark, source)
    parsed = with_column_once(
        TRANSACTION.parsed(lines),
        "moment",
        parse_unpadded_timestamp("transaction_date"),
    )
    has_timestamp = F.col("moment").isNotNull()
    order_by = [
        F.desc("moment"),
        "transaction_id",
        *descending(["category", "amount", "transaction_date"]),
    ]
    latest = _deduplicate_eligible_lines(
        parsed,
        "customer_id",
        [*order_by, *get_lineage_columns(lines)],
        TRANSACTION.is_complete() & has_timestamp,
    )
    rejection_reason = F.when(has_timestamp, TRANSACTION.defect()).otherwise("bad_date")
    return _stage_batch(
        Table(spark, target), latest, TRANSACTION, rejection_reason, strict
    ).replace()


def append_profiles(
    spark: SparkSession, source: str, target: str, strict: bool = False
) -> DataFrame:
    """Append one batch of clean profiles to ``target``. Not idempotent: a rerun appends the same rows again."""
    table = Table(spark, target)
    batch = stage_deduplicated_batch(table, read_lines(spark, source), PROFILE, strict)
    batch.add_to_quarantine()
    table.append(batch.clean)
    return table.read()
