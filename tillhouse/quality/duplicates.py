"""Detect duplicates in the feeds and the warehouse, and measure the impact of deduplication rules."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.feeds import PROFILE, TRANSACTION, split_by_hot_keys, transaction_defect
from tillhouse.functions.text import concat_matching_names
from tillhouse.operators.joins import Lookup
from tillhouse.operators.running import RunningAggregate, with_running_aggregates
from tillhouse.operators.sizing import choose_shuffle_partitions
from tillhouse.operators.skew import build_hot_key_predicate
from tillhouse.warehouse import timed_purchases


def find_duplicate_conflicts(lines: DataFrame) -> DataFrame:
    """Return duplicated transaction ids, with the raw fields that differ between their records.

    Most ids are unique, so a count by id filters them out before any fields are compared.
    """
    records = TRANSACTION.records(lines).select(
        "file_id", "line_no", *TRANSACTION.fields
    )
    fields = TRANSACTION.fields[1:]
    id_counts = records.groupBy("transaction_id").agg(F.count("*").alias("copies"))
    duplicates = Lookup(
        id_counts.filter(F.col("copies") > 1), ["transaction_id"]
    ).attach(records, "inner")
    keys = ["transaction_id", "copies"]
    grouped = duplicates.groupingSets(
        [[*keys, "file_id"], [*keys, *fields]], *keys, "file_id", *fields
    ).count()
    return grouped.groupBy(keys).agg(
        F.count("file_id").alias("files"),
        F.count(fields[0]).alias("versions"),
        concat_matching_names(
            {field: F.min(field) != F.max(field) for field in fields}
        ).alias("differing_fields"),
    )


def compare_dedup_rules(lines: DataFrame) -> DataFrame:
    """Return transaction ids where deduplicating by greatest category and by latest date keep different records.

    A selected record's amount is null if the load would reject that record.

    Most ids are unique, and aggregating before the shuffle would send their fields twice, once per rule.
    Only hot keys are therefore pre-aggregated. The rest are shuffled as is and compared only if duplicated.
    """
    rules = {
        "current": TRANSACTION,
        "newest": TRANSACTION.decided_by("transaction_date"),
    }
    non_hot, hot = split_by_hot_keys(lines)
    id_count = F.count("*").over(Window.partitionBy("transaction_id"))
    duplicates = (
        TRANSACTION.gathered(non_hot, choose_shuffle_partitions(lines))
        .withColumn("copies", id_count)
        .filter("copies > 1")
    )

    def apply_dedup_rules(records: DataFrame) -> DataFrame:
        aggregates = [
            F.max(F.struct(*feed.precedence)).alias(rule)
            for rule, feed in rules.items()
        ]
        return records.groupBy("transaction_id").agg(*aggregates)

    def get_raw_fields(rule: str) -> Column:
        return F.array(*[f"{rule}.{field}" for field in TRANSACTION.precedence])

    def build_output_columns(rule: str) -> list[Column]:
        is_valid = transaction_defect(
            f"{rule}.amount", f"{rule}.transaction_date"
        ).isNull()
        return [
            F.col(f"{rule}.transaction_date").alias(f"{rule}_date_text"),
            F.col(f"{rule}.category").alias(f"{rule}_category"),
            F.when(is_valid, F.col(f"{rule}.amount").try_cast("double")).alias(
                f"{rule}_amount"
            ),
        ]

    selected = apply_dedup_rules(duplicates).unionByName(
        apply_dedup_rules(TRANSACTION.records(hot))
    )
    mismatches = selected.filter(get_raw_fields("current") != get_raw_fields("newest"))
    return mismatches.select(
        "transaction_id",
        *build_output_columns("current"),
        *build_output_columns("newest"),
    )


def get_latest_valid_profiles(lines: DataFrame) -> DataFrame:
    """Return each customer's latest valid profile; ``rescued`` flags customers the standard load would drop."""
    sort_key = F.struct(*PROFILE.precedence)
    latest = (
        PROFILE.records(lines)
        .groupBy("customer_id")
        .agg(
            F.max(sort_key).alias("newest"),
            F.max(F.when(PROFILE.defect().isNull(), sort_key)).alias("valid"),
        )
    )
    return latest.filter(F.col("valid").isNotNull()).select(
        "customer_id",
        *[f"valid.{field}" for field in PROFILE.fields[1:]],
        (F.col("newest") != F.col("valid")).alias("rescued"),
    )


def find_double_charges(
    transactions: DataFrame, within_seconds: int = 120
) -> DataFrame:
    """Return transactions that repeat a customer, amount and category under another id within ``within_seconds``.

    Each transaction is compared only with its immediate predecessor. Hot keys are processed in blocks
    rather than in a single task.
    """
    keys = ["customer_id", "amount", "category"]
    order_by = ["second", "transaction_id"]
    charges = timed_purchases(transactions.filter(F.col("amount") > 0)).select(
        *keys, *order_by
    )
    is_hot = build_hot_key_predicate(transactions, keys)
    charge = F.struct(*order_by)
    window = Window.partitionBy(keys).orderBy(order_by)
    non_hot = charges.filter(~is_hot).withColumn("previous", F.lag(charge).over(window))
    hot = with_running_aggregates(
        charges.filter(is_hot),
        keys,
        order_by,
        {"previous": RunningAggregate("max", charge, "previous")},
    )
    gap = F.col("second") - F.col("previous.second")
    return (
        non_hot.unionByName(hot)
        .filter(gap <= within_seconds)
        .withColumns(
            {
                "previous_transaction_id": F.col("previous.transaction_id"),
                "gap_seconds": gap,
            }
        )
        .select(
            "transaction_id",
            "previous_transaction_id",
            "customer_id",
            "amount",
            "gap_seconds",
        )
    )
