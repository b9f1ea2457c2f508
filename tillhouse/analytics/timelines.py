"""Time-ordered analytics over each customer's transactions.

A regular customer's rows are sorted in a single task. Hot keys, such as the walk-in account, use a
skew-aware path that gives the same result without shuffling all their rows to one partition.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import dates, money
from tillhouse.functions.dates import SECONDS_PER_DAY
from tillhouse.operators.columns import with_non_null_column
from tillhouse.operators.dedup import descending, keep_first
from tillhouse.operators.joins import Lookup
from tillhouse.operators.running import RunningAggregate, with_running_aggregates
from tillhouse.operators.sizing import repartition_by_keys
from tillhouse.operators.skew import build_hot_key_predicate
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse import timed_purchases


def _accumulate_with_single_sort(
    purchases: DataFrame, window_seconds: int
) -> DataFrame:
    """Add running aggregates using one sort per customer.

    The rolling total is the difference of two cumulative sums, which is linear; a sliding frame would be quadratic.
    """
    time_window = Window.partitionBy("customer_id").orderBy("second")
    row_window = time_window.orderBy("second", "transaction_id")

    def cumulative_spend(offset: int) -> Column:
        return F.zeroifnull(
            F.sum("cents").over(
                time_window.rangeBetween(Window.unboundedPreceding, offset)
            )
        )

    return purchases.withColumns(
        {
            "purchase_number": F.row_number().over(row_window).cast("bigint"),
            "so_far": F.sum("cents").over(
                row_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "previous_second": F.lag("second").over(row_window),
            "in_window": cumulative_spend(0) - cumulative_spend(-window_seconds),
        }
    )


def _accumulate_in_blocks(purchases: DataFrame, window_seconds: int) -> DataFrame:
    """Add running aggregates for hot keys, computed in blocks.

    The rolling total is a cumulative sum of deltas: the net amount entering and leaving the window
    each second, ordered before that second's purchases.
    """
    second = F.col("second")
    cents = F.col("cents")
    is_purchase = F.col("transaction_id").isNotNull()
    purchases = materialize(purchases)
    deltas = (
        purchases.select(
            "customer_id",
            F.stack(F.lit(2), second, cents, second + window_seconds, -cents),
        )
        .toDF("customer_id", "second", "moved")
        .groupBy("customer_id", "second")
        .agg(F.sum("moved").alias("moved"))
    )
    aggregates = {
        "purchase_number": RunningAggregate("sum", is_purchase.cast("bigint")),
        "so_far": RunningAggregate("sum", cents),
        "previous_second": RunningAggregate(
            "max", F.when(is_purchase, second), "previous"
        ),
        "in_window": RunningAggregate("sum", "moved"),
    }
    events = purchases.unionByName(deltas, allowMissingColumns=True)
    accumulated = with_running_aggregates(
        events,
        ["customer_id"],
        ["second", F.asc_nulls_first("transaction_id")],
        aggregates,
    )
    return accumulated.filter(is_purchase).drop("moved")


def compute_running_spend(transactions: DataFrame, days: int = 30) -> DataFrame:
    """Compute per-customer running metrics for each timestamped purchase.

    Returns the purchase number, running total, rolling total over ``days`` and seconds since the previous purchase.
    """
    purchases = timed_purchases(transactions).select(
        "transaction_id", "customer_id", "second", money.cents().alias("cents")
    )
    is_hot = build_hot_key_predicate(transactions, ["customer_id"])
    regular_totals = _accumulate_with_single_sort(
        purchases.filter(~is_hot), days * SECONDS_PER_DAY
    )
    hot_totals = _accumulate_in_blocks(purchases.filter(is_hot), days * SECONDS_PER_DAY)
    return regular_totals.unionByName(hot_totals).select(
        "transaction_id",
        "customer_id",
        "purchase_number",
        money.cents_to_amount("so_far").alias("running_total"),
        money.cents_to_amount("in_window").alias(f"last_{days}_days_total"),
        (F.col("second") - F.col("previous_second")).alias("seconds_since_previous"),
    )


def _assign_visit_numbers(
    intervals: DataFrame, start_col: str, end_col: str, pause_seconds: int
) -> DataFrame:
    """Add ``visit_number`` to time intervals, which must not overlap within a customer."""
    time_window = Window.partitionBy("customer_id").orderBy(start_col)
    starts_new_visit = (
        F.col(start_col) - F.lag(end_col).over(time_window) > pause_seconds
    )
    flagged = intervals.withColumn("follows_pause", starts_new_visit)
    return flagged.withColumn(
        "visit_number", 1 + F.count_if("follows_pause").over(time_window)
    )


def _aggregate_visits(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy("customer_id", "visit_number").agg(
        F.timestamp_seconds(F.min("second")).alias("started_at"),
        F.timestamp_seconds(F.max("second")).alias("ended_at"),
        F.count("*").alias("transactions"),
        F.count_distinct("category").alias("categories"),
        money.total().alias("total_amount"),
    )


def sessionize_visits(transactions: DataFrame, pause_seconds: int = 1800) -> DataFrame:
    """Sessionize each customer's purchases into visits with no gap longer than ``pause_seconds``.

    A time bucket as wide as the gap threshold cannot contain a session boundary. For hot keys, only
    the buckets are therefore sorted and numbered, and their count is bounded by the time range.
    """
    purchases = timed_purchases(transactions).select(
        "transaction_id", "customer_id", "second", "category", "amount"
    )
    is_hot = build_hot_key_predicate(transactions, ["customer_id"])
    by_customer = repartition_by_keys(
        purchases.filter(~is_hot), transactions, "customer_id"
    )
    regular_purchases = _assign_visit_numbers(
        by_customer, "second", "second", pause_seconds
    )

    bucket_keys = ["customer_id", "slot"]
    hot_purchases = purchases.filter(is_hot).withColumn(
        "slot", F.floor(F.col("second") / (pause_seconds + 1))
    )
    buckets = hot_purchases.groupBy(bucket_keys).agg(
        F.min("second").alias("first"), F.max("second").alias("last")
    )
    visit_lookup = Lookup(
        _assign_visit_numbers(buckets, "first", "last", pause_seconds).select(
            *bucket_keys, "visit_number"
        ),
        bucket_keys,
    )
    return _aggregate_visits(regular_purchases).unionByName(
        _aggregate_visits(visit_lookup.attach(hot_purchases))
    )


def _join_version_as_of(probes: DataFrame, versions: DataFrame) -> DataFrame:
    """As-of join probe rows to versions with a union and forward fill, which avoids repeated comparisons."""
    is_probe = F.col("version").isNull()
    time_window = Window.partitionBy("customer_id").orderBy("date", is_probe)
    running_window = time_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    timeline = probes.unionByName(versions, allowMissingColumns=True).withColumns(
        {
            "in_force": F.last("version", ignorenulls=True).over(running_window),
            "versions": F.count("version").over(full_window),
        }
    )
    return timeline.filter(is_probe).drop("version")


def profiles_as_of(profiles: DataFrame, transactions: DataFrame) -> DataFrame:
    """Join each transaction to the profile version in effect on its date.

    The status is ``matched``, ``undated``, ``no_profile`` or ``before_signup``. For hot keys, the
    version is resolved once per day and then joined back to the transactions.
    """
    day_keys = ["customer_id", "date"]
    dated_profiles = with_non_null_column(
        profiles.dropna(subset="customer_id"), "date", dates.leading_date("signup_date")
    )
    versions = keep_first(
        dated_profiles, day_keys, descending(["email", "last_name"])
    ).select(
        *day_keys,
        F.struct(F.col("date").alias("profile_date"), "email", "last_name").alias(
            "version"
        ),
    )
    probes = transactions.select(
        "transaction_id",
        "customer_id",
        dates.leading_date("transaction_date").alias("date"),
    )

    is_hot = build_hot_key_predicate(transactions, ["customer_id"])
    regular_rows = _join_version_as_of(probes.filter(~is_hot), versions.filter(~is_hot))
    hot_daily_versions = _join_version_as_of(
        probes.filter(is_hot).select(day_keys).distinct(), versions.filter(is_hot)
    )
    joined = regular_rows.unionByName(
        Lookup(hot_daily_versions, day_keys).attach(probes.filter(is_hot))
    )
    status = (
        F.when(F.col("in_force").isNotNull(), "matched")
        .when(F.col("date").isNull(), "undated")
        .when(F.col("versions") == 0, "no_profile")
        .otherwise("before_signup")
    )
    return joined.select(
        "transaction_id", "customer_id", status.alias("status"), "in_force.*"
    )
