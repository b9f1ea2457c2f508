"""Base views over the profile and transaction tables, used by reports, checks and models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.feeds import PROFILE
from tillhouse.functions import dates, money
from tillhouse.functions.text import is_non_empty
from tillhouse.operators.columns import with_non_null_column
from tillhouse.operators.dedup import descending, keep_first


def get_current_profiles(profiles_df: DataFrame) -> DataFrame:
    """Return each customer's latest profile, using the same deduplication precedence as the load."""
    return keep_first(
        profiles_df.select(*PROFILE.fields),
        ["customer_id"],
        descending(PROFILE.precedence),
    )


def signups(profiles_df: DataFrame) -> DataFrame:
    """Return each customer's earliest valid signup date as ``signup``."""
    earliest_df = profiles_df.groupBy("customer_id").agg(
        F.min(dates.leading_date("signup_date")).alias("signup")
    )
    return earliest_df.filter(F.col("signup").isNotNull())


def spend_by_customer(transactions_df: DataFrame) -> DataFrame:
    """Return the ``transactions`` count and unrounded ``cents`` total per customer id.

    Joining this instead of the raw transactions avoids skew, since every customer has a single row.
    """
    return transactions_df.groupBy("customer_id").agg(
        F.count("*").alias("transactions"), F.sum(money.cents()).alias("cents")
    )


def dated_transactions(transactions_df: DataFrame) -> DataFrame:
    """Return the transactions whose ``transaction_date`` starts with a valid date, parsed into ``date``."""
    return with_non_null_column(
        transactions_df, "date", dates.leading_date("transaction_date")
    )


def dated_purchases(transactions_df: DataFrame) -> DataFrame:
    """Return the :func:`dated_transactions` that have a non-empty customer id."""
    return dated_transactions(transactions_df.filter(is_non_empty("customer_id")))


def timed_purchases(transactions_df: DataFrame) -> DataFrame:
    """Return the transactions with a customer id and an exact timestamp, adding its Unix time as ``second``."""
    epoch_seconds = F.unix_seconds(dates.exact_timestamp("transaction_date"))
    return with_non_null_column(
        transactions_df.filter(is_non_empty("customer_id")), "second", epoch_seconds
    )
