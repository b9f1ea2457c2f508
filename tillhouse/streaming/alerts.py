"""Detect large transactions and bursts of small transactions that add up to a large amount."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.feeds import parse_transactions_with_amount
from tillhouse.functions import money
from tillhouse.functions.dates import SECONDS_PER_HOUR
from tillhouse.operators.joins import Lookup
from tillhouse.sources.deliveries import ARRIVAL_ORDER
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Progress, Table
from tillhouse.streaming.runtime import (
    AVAILABLE_NOW,
    Trigger,
    batch_timestamp,
    for_each_batch,
)
from tillhouse.warehouse import get_current_profiles, timed_purchases

_WINDOW_SECONDS = SECONDS_PER_HOUR
_SLIDE_SECONDS = SECONDS_PER_HOUR // 4

# Windows that start in the same span share one state store entry. A purchase falls in four windows
# but usually only one span, so the state is a third of the size it would be with one entry per window.
_SPAN_SECONDS = 2 * SECONDS_PER_HOUR


def build_email_lookup(profiles_df: DataFrame) -> Lookup:
    """Build a lookup of current customer emails, reused across micro-batches of :func:`alert_on_large_amounts`."""
    emails_df = get_current_profiles(profiles_df).select(
        "customer_id", F.lit(True).alias("has_profile"), "email"
    )
    return Lookup(emails_df, ["customer_id"])


def alert_on_large_amounts(
    lines: DataFrame,
    email_lookup: Lookup,
    target: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Append one alert per transaction ID to ``target``, based on its first line with a valid, large amount.

    Seen IDs are tracked in streaming state, so later duplicates neither repeat nor retract an alert.
    """

    def append_alerts(
        batch_df: DataFrame, alerts_table: Table, progress: Progress
    ) -> None:
        alerts_table.append(
            email_lookup.attach(materialize(batch_df)).fillna({"has_profile": False}),
            progress,
        )

    large_transactions_df = (
        parse_transactions_with_amount(lines)
        .filter(money.is_large("amount"))
        .withColumn("batch", batch_timestamp())
    )
    first_seen_df = large_transactions_df.groupBy("transaction_id").agg(
        F.min(F.struct(*ARRIVAL_ORDER, "customer_id", "amount")).alias("first"),
        (F.min("batch") == F.max("batch")).alias("is_new"),
    )
    alerted_at = F.col("first.landed_at").alias("alerted_at")
    alerts_df = first_seen_df.filter("is_new").select(
        "transaction_id", "first.customer_id", "first.amount", alerted_at
    )
    return [for_each_batch(alerts_df, target, append_alerts, trigger)]


def _window_totals(offset: int) -> Column:
    """Aggregate the purchase count and total for the window that starts ``offset`` seconds into a span."""
    start = F.col("span") * _SPAN_SECONDS + offset
    cents = F.when(
        (F.col("second") - start).between(0, _WINDOW_SECONDS - 1), F.col("cents")
    )
    return F.struct(
        start.alias("start"),
        F.count(cents).alias("transactions"),
        F.sum(cents).alias("cents"),
    )


def detect_spending_bursts(
    transactions: DataFrame, min_transactions: int = 3
) -> DataFrame:
    """Return the one-hour windows in which a customer's small transactions add up to a large amount.

    Windows slide every 15 minutes, and overlapping windows are all returned. Supports batch and streaming input.
    """
    second = F.col("second")
    spans = F.sequence(
        F.floor((second - _WINDOW_SECONDS + _SLIDE_SECONDS) / _SPAN_SECONDS),
        F.floor(second / _SPAN_SECONDS),
    )
    return (
        timed_purchases(transactions.filter(~money.is_large("amount")))
        .select(
            "customer_id",
            "second",
            money.cents().alias("cents"),
            F.explode(spans).alias("span"),
        )
        .groupBy("customer_id", "span")
        .agg(
            F.array(
                *map(_window_totals, range(0, _SPAN_SECONDS, _SLIDE_SECONDS))
            ).alias("windows")
        )
        .select("customer_id", F.inline("windows"))
        .select(
            "customer_id",
            F.timestamp_seconds("start").alias("window_start"),
            "transactions",
            money.cents_to_amount("cents").alias("total_amount"),
        )
        .filter(
            (F.col("transactions") >= min_transactions) & money.is_large("total_amount")
        )
    )


def maintain_spending_bursts(
    transactions: DataFrame,
    target: str,
    min_transactions: int = 3,
    trigger: Trigger = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Incrementally upsert the results of :func:`detect_spending_bursts` into ``target``.

    Counts and sums only increase, so a qualifying window never needs to be retracted, even when
    rows arrive out of order.
    """

    def merge_batch(batch_df: DataFrame, table: Table, progress: Progress) -> None:
        table.merge(batch_df, ["customer_id", "window_start"], progress)

    return [
        for_each_batch(
            detect_spending_bursts(transactions, min_transactions),
            target,
            merge_batch,
            trigger,
        )
    ]
