"""Backfill the spending report for every past day from the landed lines in a single pass.

Days are not loaded individually. Each key's current record changes on only a few days, and those changes are
applied to customers as signed deltas. Most keys occur once, so their lines are shuffled by key directly. Hot key
lines and each customer's sales are first reduced to one row per day, so the number of days bounds their windows.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.feeds import PROFILE, TRANSACTION, Feed, split_by_hot_keys
from tillhouse.functions import dates, money
from tillhouse.operators.dedup import descending, keep_first
from tillhouse.operators.sizing import choose_shuffle_partitions
from tillhouse.sources.tables import Table


def _build_validity_intervals(
    lines: DataFrame, feed: Feed, num_partitions: int
) -> DataFrame:
    """Return each valid record that was ever its key's current version, with its ``since`` and ``until`` dates."""
    landed_date = dates.to_utc_date("landed_at")
    regular_lines, hot_lines = split_by_hot_keys(lines)
    deduped_hot = keep_first(
        feed.records(hot_lines), [feed.key, landed_date], descending(feed.precedence)
    )
    records = feed.gathered(
        regular_lines.unionByName(deduped_hot.select(regular_lines.columns)),
        num_partitions,
    )
    versions = records.select(
        feed.key, landed_date.alias("since"), F.struct(*feed.precedence).alias("copy")
    )

    # Sort each day's highest-precedence version first, so no other version from that day can take effect.
    window = Window.partitionBy(feed.key).orderBy("since", F.desc("copy"))
    candidates = versions.withColumn(
        "before", F.max("copy").over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
    effective_versions = candidates.filter(
        F.col("before").isNull() | (F.col("copy") > F.col("before"))
    )
    intervals = effective_versions.select(
        feed.key, "copy.*", "since", F.lead("since").over(window).alias("until")
    )
    return intervals.filter(feed.defect().isNull())


def _intervals_to_events(intervals: DataFrame, **columns: Column) -> DataFrame:
    """Convert intervals to customer events, with ``sign`` 1 on the start ``day`` and -1 on the end ``day``, if any."""
    events = F.stack(F.lit(2), "since", F.lit(1), "until", F.lit(-1)).alias(
        "day", "sign"
    )
    return (
        intervals.select("*", events)
        .dropna(subset="day")
        .withColumns(columns)
        .select("customer_id", "day", *columns)
    )


def spending_history(
    profile_lines: DataFrame, transaction_lines: DataFrame
) -> DataFrame:
    """Build the SCD Type 2 history of each customer's ``email`` and ``total_spending``.

    Each row applies from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).
    """
    sign = F.col("sign")
    cents = sign * money.cents(money.parse_amount("amount"))
    profile = F.struct("day", "sign", F.when(sign > 0, F.col("email")).alias("email"))
    num_partitions = max(
        choose_shuffle_partitions(profile_lines),
        choose_shuffle_partitions(transaction_lines),
    )
    sales = _intervals_to_events(
        _build_validity_intervals(transaction_lines, TRANSACTION, num_partitions),
        kept=sign,
        cents=cents,
    )
    profiles = _intervals_to_events(
        _build_validity_intervals(profile_lines, PROFILE, num_partitions),
        profile=profile,
    )
    daily_sales = sales.groupBy("customer_id", "day").agg(
        F.sum("kept").alias("kept"), F.sum("cents").alias("cents")
    )
    # Profiles are already partitioned by customer. Co-partition the sales to avoid reshuffling the profiles.
    events = daily_sales.repartition(num_partitions, "customer_id").unionByName(
        profiles, allowMissingColumns=True
    )

    # The range frame includes all rows of the same day, so only a day's first row can be a change.
    window = Window.partitionBy("customer_id").orderBy("day")
    email = F.max("profile").over(window)["email"]
    total = F.when(
        F.sum("kept").over(window) > 0,
        money.cents_to_amount(F.sum("cents").over(window)),
    )
    snapshots = events.select(
        "customer_id", "day", email.alias("email"), total.alias("total_spending")
    )
    state = F.struct("email", "total_spending")
    changes = snapshots.withColumn(
        "is_change", ~state.eqNullSafe(F.lag(state).over(window))
    ).filter("is_change")
    validity_cols = [
        F.col("day").alias("valid_from"),
        F.lead("day").over(window).alias("valid_to"),
    ]
    return changes.select(
        "customer_id", *validity_cols, "email", "total_spending"
    ).dropna(subset="email")


def publish_spending_history(
    profile_lines: DataFrame, transaction_lines: DataFrame, target: str
) -> DataFrame:
    """Overwrite the table ``target`` with the :func:`spending_history` and return its rows."""
    return (
        Table(profile_lines.sparkSession, target)
        .replace(spending_history(profile_lines, transaction_lines))
        .read()
    )


def get_report_as_of(history: DataFrame, as_of: date) -> DataFrame:
    """Return the report that the daily load would have published for the date ``as_of``."""
    is_valid = (F.col("valid_from") <= as_of) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > as_of)
    )
    return history.filter(is_valid).drop("valid_from", "valid_to")
