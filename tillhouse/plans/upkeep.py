"""Upsert and compaction jobs that keep the stored tables current without a full reload.

Each job updates its table atomically and is idempotent: rerunning the same batch leaves the same rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.feeds import DATE_PARTS, PROFILE, TRANSACTION
from tillhouse.operators.changes import ACTION, apply_changes
from tillhouse.plans.silver import stage_deduplicated_batch
from tillhouse.sources.deliveries import read_lines
from tillhouse.sources.tables import Table

_PROFILE_VALUES = (*PROFILE.fields[1:], *DATE_PARTS)


def _sortable_profile_struct() -> Column:
    """Build a profile struct whose sort order matches the load's deduplication ranking."""
    return F.struct(*PROFILE.precedence, *DATE_PARTS)


def _unpack_profile(profile: Column) -> list[Column]:
    return [profile[name].alias(name) for name in _PROFILE_VALUES]


def upsert_transactions(
    spark: SparkSession, source: str, target: str, strict: bool = False
) -> DataFrame:
    """Upsert the transaction lines at ``source`` into ``target``; incoming rows always replace matching rows.

    The merge writes the batch without reading the existing rows. Returns the table's rows, each
    with the action ``inserted``, ``replaced`` or ``kept``.
    """
    table = Table(spark, target)
    batch = stage_deduplicated_batch(
        table, read_lines(spark, source), TRANSACTION, strict
    )
    existing_rows = table.read_or_empty(batch.clean.schema)
    batch.add_to_quarantine()
    upserted_rows = table.merge(batch.clean, ["transaction_id"])

    unchanged_rows = existing_rows.join(
        upserted_rows, "transaction_id", "left_anti"
    ).withColumn(ACTION, F.lit("kept"))
    replaced_keys = existing_rows.join(
        upserted_rows, "transaction_id", "left_semi"
    ).select("transaction_id", F.lit("replaced").alias(ACTION))
    return unchanged_rows.unionByName(
        upserted_rows.drop(ACTION)
        .join(replaced_keys, "transaction_id", "left")
        .fillna({ACTION: "inserted"})
    )


def upsert_profiles(
    spark: SparkSession, source: str, target: str, strict: bool = False
) -> DataFrame:
    """Upsert the profile lines at ``source`` into ``target``, leaving one row per customer.

    Returns the table's rows with the action ``inserted``, ``replaced``, ``kept`` or ``stale``.
    ``stale`` means the incoming profile was older than the existing one and was ignored.
    """
    table = Table(spark, target)
    batch = stage_deduplicated_batch(table, read_lines(spark, source), PROFILE, strict)
    existing_rows = table.read_or_empty(batch.clean.schema)
    latest_profiles = existing_rows.groupBy("customer_id").agg(
        F.max(_sortable_profile_struct()).alias("old"), F.count("*").alias("copies")
    )
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(new["signup_date"] < old["signup_date"], "stale")
        .otherwise("replaced")
    )
    profile = F.when(action.isin("inserted", "replaced"), new).otherwise(old)
    changes = (
        latest_profiles.join(
            batch.clean.read().select(
                "customer_id", _sortable_profile_struct().alias("new")
            ),
            "customer_id",
            "full",
        )
        .filter(new.isNotNull() | (F.col("copies") > 1))
        .select("customer_id", *_unpack_profile(profile), action.alias(ACTION))
    )
    batch.add_to_quarantine()
    return apply_changes(
        existing_rows, table.merge(changes, ["customer_id"]), ["customer_id"]
    ).fillna({ACTION: "kept"})


def compact_profiles(spark: SparkSession, target: str) -> DataFrame:
    """Compact an appended profile table to the latest row per customer to prevent join fan-out.

    Returns the retained profiles with each customer's row count and distinct version count before compaction.
    """
    table = Table(spark, target)
    columns = ["customer_id", *_PROFILE_VALUES]
    versions = table.read().groupBy(*columns).count()
    compacted = table.stage(
        versions.groupBy("customer_id")
        .agg(
            F.max(_sortable_profile_struct()).alias("newest"),
            F.sum("count").alias("rows_before"),
            F.count("*").alias("versions_before"),
        )
        .select(
            "customer_id",
            *_unpack_profile(F.col("newest")),
            "rows_before",
            "versions_before"
        )
    )
    table.replace(compacted.select(columns))
    return compacted.read()
