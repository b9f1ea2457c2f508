"""Stream-stream join of signups to their first-week purchases, regardless of which arrives first.

There is no watermark, so both sides stay in the join state indefinitely. The state is keyed by customer and
week, and a micro-batch accesses only the keys of its own rows.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.feeds import PROFILE, WALK_IN_CUSTOMER, parse_transactions_with_timestamp
from tillhouse.functions import dates
from tillhouse.functions.text import is_non_empty
from tillhouse.operators.columns import with_non_null_column
from tillhouse.sources.tables import Progress, Table
from tillhouse.streaming.runtime import AVAILABLE_NOW, Trigger, for_each_batch

_WEEK_DAYS = 7


def _week_index(date: Column | str) -> Column:
    return F.floor(F.unix_date(date) / _WEEK_DAYS).cast("int")


def match_first_week(
    profile_lines: DataFrame,
    transaction_lines: DataFrame,
    target: str,
    trigger: Trigger = AVAILABLE_NOW,
    busy_customers: Collection[str] = (WALK_IN_CUSTOMER,),
    salts: int = 256,
) -> list[StreamingQuery]:
    """Append to ``target`` a row per signup, and a row per purchase line in the first seven days of a signup.

    To reduce skew, purchases of ``busy_customers`` are salted across ``salts`` buckets, and their signups are
    replicated to each. Both arguments determine the state keys, so they must not change when the job is resumed.
    """
    num_salts = F.when(F.col("customer_id").isin(*busy_customers), salts).otherwise(1)
    profiles_df = with_non_null_column(
        PROFILE.records(profile_lines),
        "signup_date",
        dates.parse_strict_date("signup_date"),
    )
    signups_df = (
        profiles_df.filter(is_non_empty("customer_id"))
        .select("customer_id", "signup_date")
        .dropDuplicates()
    )
    # A seven-day window spans at most two week buckets, so a purchase joins to at most thirteen signups.
    weeks = F.sequence(
        _week_index("signup_date"),
        _week_index(F.date_add("signup_date", _WEEK_DAYS - 1)),
    )
    exploded_signups_df = signups_df.withColumn("week", F.explode(weeks))
    exploded_signups_df = exploded_signups_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )

    purchases_df = (
        parse_transactions_with_timestamp(transaction_lines)
        .filter(is_non_empty("customer_id"))
        .select(
            "customer_id",
            "transaction_id",
            F.col("moment").alias("purchased_at"),
            _week_index(dates.to_utc_date("moment")).alias("week"),
            F.pmod(F.hash("transaction_id"), num_salts).alias("salt"),
        )
    )
    matches_df = exploded_signups_df.join(
        purchases_df, ["customer_id", "week", "salt"]
    ).drop("week", "salt")
    matches_df = matches_df.filter(
        F.datediff(dates.to_utc_date("purchased_at"), "signup_date").between(
            0, _WEEK_DAYS - 1
        )
    )

    def append_batch(batch_df: DataFrame, table: Table, progress: Progress) -> None:
        table.append(batch_df, progress)

    return [
        for_each_batch(
            matches_df.unionByName(signups_df, allowMissingColumns=True),
            target,
            append_batch,
            trigger,
            "append",
        )
    ]


def summarize_first_week(matches_df: DataFrame) -> DataFrame:
    """Return each signup's count of distinct first-week transactions and its earliest purchase time."""
    return matches_df.groupBy("customer_id", "signup_date").agg(
        F.count_distinct("transaction_id").alias("purchases"),
        F.min("purchased_at").alias("first_purchase_at"),
    )
