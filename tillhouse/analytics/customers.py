"""Exports and reports built on each customer's current profile."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.feeds import MISSING_EMAIL, PROFILE
from tillhouse.functions import dates, money
from tillhouse.functions.text import folded, is_non_empty
from tillhouse.operators.columns import with_non_null_column
from tillhouse.operators.dedup import top_per_key
from tillhouse.operators.joins import Lookup
from tillhouse.sources.exports import replace_export
from tillhouse.warehouse import get_current_profiles, spend_by_customer

_VALID_EMAIL_PATTERN = r"^[a-z0-9._%+-]++@[a-z0-9-]++(?:\.[a-z0-9-]++)++\z"


def transaction_detail(profiles: DataFrame, transactions: DataFrame) -> DataFrame:
    """Left join current profiles to transactions. Customers without transactions get null transaction columns."""
    detail_cols = ["transaction_id", "transaction_date", "amount", "category"]
    profile_lookup = Lookup(get_current_profiles(profiles), ["customer_id"])
    matched = profile_lookup.attach(
        transactions.select("customer_id", *detail_cols), "inner"
    )
    unmatched = profile_lookup.rows.join(
        transactions.select("customer_id").distinct(), "customer_id", "left_anti"
    )
    return matched.select(*PROFILE.fields, *detail_cols).unionByName(
        unmatched, allowMissingColumns=True
    )


def export_transaction_detail(
    profiles: DataFrame, transactions: DataFrame, target: str
) -> DataFrame:
    """Overwrite the export at ``target`` with :func:`transaction_detail` and return the exported rows."""
    return replace_export(
        transaction_detail(profiles, transactions), target, "transaction detail"
    )


def _collect_top_values(
    df: DataFrame, column: str, order_by: Sequence[Column | str], n: int, alias: str
) -> DataFrame:
    """Collect each customer's top ``n`` values into an ordered array. The limit is applied before aggregation."""
    top_n = top_per_key(df, ["customer_id"], order_by, n)
    return top_n.groupBy("customer_id").agg(
        F.sort_array(F.collect_list(F.struct("place", column)))[column].alias(alias)
    )


def summaries(
    profiles: DataFrame,
    transactions: DataFrame,
    max_categories: int = 3,
    max_purchases: int = 5,
) -> DataFrame:
    """Return each customer's current email, total spending, top categories by spending and latest transaction IDs."""
    by_category = transactions.filter(is_non_empty("category")).groupBy(
        "customer_id", "category"
    )
    spend = by_category.agg(money.total().alias("spent"))
    top_categories = _collect_top_values(
        spend, "category", [F.desc("spent"), "category"], max_categories, "favourites"
    )
    timestamped = with_non_null_column(
        transactions, "moment", dates.exact_timestamp("transaction_date")
    )
    latest = _collect_top_values(
        timestamped,
        "transaction_id",
        [F.desc("moment"), "transaction_id"],
        max_purchases,
        "latest",
    )
    return (
        get_current_profiles(profiles)
        .join(spend_by_customer(transactions), "customer_id", "left")
        .join(top_categories, "customer_id", "left")
        .join(latest, "customer_id", "left")
        .select(
            "customer_id",
            "email",
            F.zeroifnull("transactions").alias("transactions"),
            money.cents_to_amount("cents").alias("total_spending"),
            F.coalesce("favourites", F.array()).alias("top_categories"),
            F.coalesce("latest", F.array()).alias("latest_transaction_ids"),
        )
    )


def export_summaries(
    profiles: DataFrame, transactions: DataFrame, target: str
) -> DataFrame:
    """Overwrite the export at ``target`` with :func:`summaries` as JSON Lines and return the rows read back."""
    return replace_export(
        summaries(profiles, transactions), target, "customer summaries", "json"
    )


def summarize_by_email_domain(
    profiles: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Aggregate customers and spending by email domain, grouping ``missing`` and ``malformed`` emails separately."""
    email = F.col("email")
    status = (
        F.when(~is_non_empty(email) | (email == MISSING_EMAIL), "missing")
        .when(email.rlike(_VALID_EMAIL_PATTERN), "valid")
        .otherwise("malformed")
    )
    return (
        get_current_profiles(profiles)
        .withColumn("email", folded(email))
        .withColumn("status", status)
        .join(spend_by_customer(transactions), "customer_id", "left")
        .groupBy(
            "status",
            F.when(F.col("status") == "valid", F.substring_index(email, "@", -1)).alias(
                "domain"
            ),
        )
        .agg(
            F.count("*").alias("customers"),
            F.zeroifnull(money.cents_to_amount(F.sum("cents"))).alias("total_spending"),
        )
    )
