"""Entry points that run the data quality checks on a snapshot folder."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.feeds import FEEDS, PROFILE, TRANSACTION
from tillhouse.quality import (
    accounting,
    arrivals,
    corrections,
    duplicates,
    formats,
    monitors,
    stored,
)
from tillhouse.sources import snapshot
from tillhouse.sources.scratch import create_scratch_folder


def _read_lines_by_feed(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: snapshot.read(spark, data_dir, f"{name}_lines") for name in FEEDS}


def feed_schema_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each landed file's column types from its values."""
    return formats.infer_field_types(_read_lines_by_feed(spark, data_dir))


def header_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each landed file's header has the expected columns in the expected order."""
    return formats.detect_header_drift(
        snapshot.read(spark, data_dir, "raw_files"),
        _read_lines_by_feed(spark, data_dir),
    )


def quoted_field_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse profile lines using CSV quoting rules and flag those that a plain comma split misreads."""
    return formats.parse_quoted_profiles(
        snapshot.read(spark, data_dir, "profile_lines")
    )


def date_text_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the transaction feed's mixed-format date strings as timestamps."""
    return formats.repair_dates(snapshot.read(spark, data_dir, "transaction_lines"))


def category_cleansing_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw category to its cleaned value, showing which spellings are merged."""
    return formats.build_category_cleansing_map(
        snapshot.read(spark, data_dir, "transaction_lines")
    )


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered files that duplicate another file's content under a new name."""
    return arrivals.find_duplicate_files(
        snapshot.read(spark, data_dir, "source_objects")
    )


def delivery_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's daily volume, including days with no deliveries."""
    return arrivals.build_delivery_calendar(
        snapshot.read(spark, data_dir, "raw_files"),
        _read_lines_by_feed(spark, data_dir),
    )


def delivery_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a feed's volume was zero, or far below or above its baseline for that weekday."""
    return monitors.detect_volume_anomalies(delivery_calendar(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delay between transaction date and first arrival."""
    return arrivals.summarize_arrival_delays(
        snapshot.read(spark, data_dir, "transaction_lines")
    )


def transaction_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every transaction line excluded from the clean table, with the reason."""
    lines = snapshot.read(spark, data_dir, "transaction_lines")
    target = create_scratch_folder(spark, "quarantine").uri
    return accounting.publish_quarantine(lines, TRANSACTION, target).drop(
        TRANSACTION.key
    )


def profile_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every profile line excluded from the clean table, with the reason."""
    lines = snapshot.read(spark, data_dir, "profile_lines")
    target = create_scratch_folder(spark, "quarantine").uri
    return accounting.publish_quarantine(lines, PROFILE, target)


def file_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each landed transaction file's lines by load outcome."""
    return accounting.reconcile_files(
        snapshot.read(spark, data_dir, "raw_files"),
        snapshot.read(spark, data_dir, "transaction_lines"),
    )


def suspect_transaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed files with a statistically significant excess of rejected lines."""
    return monitors.find_suspect_files(file_load_reconciliation(spark, data_dir))


def quarantined_transaction_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair transactions quarantined only for a nonstandard amount or date format."""
    return corrections.repair_quarantined_lines(
        snapshot.read(spark, data_dir, "transaction_lines")
    )


def transaction_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the field-level changes that the landed batch would make to stored transactions."""
    lines = snapshot.read(spark, data_dir, "transaction_lines")
    return corrections.find_corrections(lines, snapshot.transactions(spark, data_dir))


def daily_totals_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report published daily totals that the landed batch's late rows and corrections would change."""
    lines = snapshot.read(spark, data_dir, "transaction_lines")
    return corrections.compute_restated_totals(
        lines, snapshot.transactions(spark, data_dir)
    )


def transaction_copy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicated transaction ids and their conflicting fields."""
    return duplicates.find_duplicate_conflicts(
        snapshot.read(spark, data_dir, "transaction_lines")
    )


def dedup_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions that would load differently if deduplicated by latest date instead of greatest category."""
    return duplicates.compare_dedup_rules(
        snapshot.read(spark, data_dir, "transaction_lines")
    )


def profile_last_valid_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest valid profile, even when a newer line is invalid."""
    return duplicates.get_latest_valid_profiles(
        snapshot.read(spark, data_dir, "profile_lines")
    )


def double_charge_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases that were probably charged twice under different ids."""
    return duplicates.find_double_charges(snapshot.transactions(spark, data_dir))


def stored_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the string columns of both stored tables: null, empty, distinct and most frequent values."""
    table_names = ("stored_profiles", "stored_transactions")
    return stored.profile_columns(
        {name: snapshot.read(spark, data_dir, name) for name in table_names}
    )


def gold_totals_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the spending report's grand total with the transaction total."""
    return stored.reconcile_totals(
        snapshot.profiles(spark, data_dir), snapshot.transactions(spark, data_dir)
    )


def orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer ids with transactions but no profile, and suggest a likely matching profile."""
    return stored.find_orphan_customers(
        snapshot.profiles(spark, data_dir), snapshot.transactions(spark, data_dir)
    )
