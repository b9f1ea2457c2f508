"""Preview a batch's changes to stored transactions and repair its quarantined lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.feeds import TRANSACTION
from tillhouse.functions import dates, money
from tillhouse.functions.text import concat_matching_names
from tillhouse.operators.columns import with_column_once
from tillhouse.sources.scratch import materialize

# Characters that source systems add around amounts: spaces, quotes and the shop's currency symbol.
_AMOUNT_TRIM_CHARS = ' "$'


def _select_valid_rows(records: DataFrame, *passthrough_columns: str) -> DataFrame:
    validated = with_column_once(records, "is_valid", TRANSACTION.defect().isNull())
    return validated.filter("is_valid").select(
        *TRANSACTION.clean_columns(F.lit(True)).values(), *passthrough_columns
    )


def find_corrections(lines: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return the stored transactions that merging ``lines`` would update, with the changed fields."""
    incoming = _select_valid_rows(TRANSACTION.winners(lines)).alias("new")
    change_flags = {
        field: ~F.col(f"old.{field}").eqNullSafe(F.col(f"new.{field}"))
        for field in TRANSACTION.fields[1:]
    }
    return (
        incoming.join(transactions.alias("old"), "transaction_id")
        .withColumn("changed_fields", concat_matching_names(change_flags))
        .filter(F.col("changed_fields") != "")
        .select(
            "transaction_id",
            "changed_fields",
            *[
                F.col(f"{side}.{field}").alias(f"{side}_{field}")
                for field in change_flags
                for side in ("old", "new")
            ],
        )
    )


def compute_restated_totals(lines: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return the stored business dates whose totals would change from late rows and corrections in ``lines``.

    Transactions without a valid date are grouped under a null date.
    """
    batch = _select_valid_rows(TRANSACTION.winners(lines))
    incoming = materialize(batch.select("transaction_id", "transaction_date", "amount"))
    upsert_keys = incoming.select("transaction_id", F.lit(True).alias("replaced"))
    stored = transactions.join(upsert_keys, "transaction_id", "left").withColumn(
        "is_stored", F.lit(True)
    )
    combined = stored.unionByName(incoming, allowMissingColumns=True)

    in_published = F.col("is_stored").isNotNull()
    in_restated = F.col("replaced").isNull()
    daily_totals = combined.groupBy(
        dates.leading_date("transaction_date").alias("business_date")
    ).agg(
        F.count_if(in_published).alias("published_transactions"),
        F.count_if(in_restated).alias("restated_transactions"),
        money.total(F.when(in_published, F.col("amount"))).alias("published_total"),
        F.zeroifnull(money.total(F.when(in_restated, F.col("amount")))).alias(
            "restated_total"
        ),
    )
    published, restated = (
        F.array(f"{side}_transactions", f"{side}_total")
        for side in ("published", "restated")
    )
    return daily_totals.filter(
        (F.col("published_transactions") > 0) & (published != restated)
    )


def repair_quarantined_lines(lines: DataFrame) -> DataFrame:
    """Repair lines that survive deduplication but are quarantined, where the fix is unambiguous.

    Handles amounts with quotes or a currency symbol, and dates with slashes or surrounding spaces.
    ``repaired_fields`` lists the fields that changed. The rows can be merged into the clean table after review.
    """
    deduplicated = with_column_once(
        TRANSACTION.winners(lines), "reason", TRANSACTION.defect()
    )
    repaired_date = dates.format_utc_timestamp(
        dates.repaired_timestamp("transaction_date")
    )
    repairs = {
        "transaction_date": F.coalesce(repaired_date, "transaction_date"),
        "amount": F.btrim("amount", F.lit(_AMOUNT_TRIM_CHARS)),
    }
    repaired_fields = concat_matching_names(
        {field: value != F.col(field) for field, value in repairs.items()}
    )
    quarantined = deduplicated.filter(F.col("reason").isin(*TRANSACTION.unreadable))
    return _select_valid_rows(
        quarantined.withColumns({**repairs, "repaired_fields": repaired_fields}),
        "repaired_fields",
    )
