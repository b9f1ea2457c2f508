"""Test analytics reports on small synthetic inputs, using hand-computed results and non-default parameters."""

from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import (
    LARGE_DATA_CONF,
    assert_rows_equal,
    create_df,
    rows,
    stored_transactions,
)
from tillhouse import schemas
from tillhouse.analytics import amounts, baskets, lifecycle, rankings, timelines
from tillhouse.operators.sizing import TASK_ROWS_SETTING
from tillhouse.operators.skew import HOT_KEY_ROWS_SETTING
from tillhouse.session import settings

START = datetime(2024, 3, 1, 23, 50)


@pytest.fixture(params=["ordinary", "hot"])
def any_customer(request, spark):
    """Run the test twice: with default settings, and with every customer treated as a hot key."""
    with settings(
        spark,
        LARGE_DATA_CONF | {HOT_KEY_ROWS_SETTING: "1"} if request.param == "hot" else {},
    ):
        yield


def after(seconds):
    return START + timedelta(seconds=seconds)


def profiles(spark, *versions):
    records = [
        (customer_id, "Ann", "Lee", email, day, "", "", "")
        for customer_id, email, day in versions
    ]
    return create_df(spark, schemas.PROFILES_SCHEMA, records)


def test_spend_window_includes_timestamp_ties_and_excludes_lower_bound(
    spark, any_customer
):
    purchases = [
        ("1", str(after(offset)), amount, "A")
        for offset, amount in [(0, 1), (0, 2), (86399, 4), (86400, 8)]
    ]
    assert rows(
        timelines.compute_running_spend(stored_transactions(spark, purchases), days=1)
    ) == [
        ("t0", "1", 1, 1.0, 3.0, None),
        ("t1", "1", 2, 3.0, 3.0, 0),
        ("t2", "1", 3, 7.0, 7.0, 86399),
        ("t3", "1", 4, 15.0, 12.0, 1),
    ]


def test_gap_equal_to_timeout_continues_session_across_midnight(spark, any_customer):
    purchases = [
        ("1", str(after(offset)), 1.0, category)
        for offset, category in [(0, "A"), (600, None), (1201, "A")]
    ]
    assert rows(
        timelines.sessionize_visits(
            stored_transactions(spark, purchases), pause_seconds=600
        )
    ) == [
        ("1", 1, after(0), after(600), 2, 1, 2.0),
        ("1", 2, after(1201), after(1201), 1, 1, 1.0),
    ]


def test_as_of_join_includes_profile_effective_date(spark, any_customer):
    profiles_df = profiles(
        spark,
        ("1", "old", "2024-01-01"),
        ("1", "new", "2024-02-01"),
        ("2", "undated", "0000-00-00"),
    )
    keys = [
        ("1", "2023-12-31"),
        ("1", "2024-01-31"),
        ("1", "2024-02-01"),
        ("1", "soon"),
        ("2", "2024-02-01"),
    ]
    result_df = timelines.profiles_as_of(
        profiles_df, stored_transactions(spark, [(*key, 1.0, "A") for key in keys])
    )
    assert rows(result_df, "transaction_id", "status", "email") == [
        ("t0", "before_signup", None),
        ("t1", "matched", "old"),
        ("t2", "matched", "new"),
        ("t3", "undated", None),
        ("t4", "no_profile", None),
    ]


def test_ties_share_rank_and_non_buyers_rank_below_zero_spend(spark):
    totals = {"top": 60.0, "tie1": 20.0, "tie2": 20.0, "zero": 0.0, "unknown": 500.0}
    profiles_df = profiles(
        spark,
        *[
            (name, None, "2024-01-01")
            for name in ("top", "top", "tie1", "tie2", "zero", "none")
        ],
    )
    transactions_df = stored_transactions(
        spark, [(name, None, amount, "A") for name, amount in totals.items()]
    )
    assert rows(rankings.spending_rank(profiles_df, transactions_df)) == [
        ("none", None, 5, None),
        ("tie1", 20.0, 2, 1.0),
        ("tie2", 20.0, 2, 1.0),
        ("top", 60.0, 1, 0.6),
        ("zero", 0.0, 4, 1.0),
    ]


def test_month_without_buyers_reports_lapsed_customers(spark):
    months = [("1", 1), ("1", 2), ("1", 5), ("2", 2)]
    transactions_df = stored_transactions(
        spark, [(customer, f"2024-0{month}-15", 1.0, "A") for customer, month in months]
    )
    assert rows(lifecycle.compute_monthly_lifecycle(transactions_df)) == [
        (date(2024, 1, 1), 1, 1, 0, 0, 0),
        (date(2024, 2, 1), 2, 1, 1, 0, 0),
        (date(2024, 3, 1), 0, 0, 0, 0, 2),
        (date(2024, 5, 1), 1, 0, 0, 1, 0),
    ]


def test_amount_at_iqr_threshold_is_not_an_outlier(spark):
    purchases = [
        ("1", None, amount, None)
        for amount in (0.1, 0.1, 0.2, 0.2, 0.3, 0.3, 0.5, 0.51)
    ]
    assert rows(
        amounts.find_outliers(stored_transactions(spark, purchases), ranges=1),
        "amount",
        "q1",
        "q3",
    ) == [(0.51, 0.1, 0.3)]


@pytest.fixture
def four_baskets(spark):
    contents = ["AAB", "ABC", "AC", "Z"]
    return stored_transactions(
        spark,
        [
            (basket, "2024-01-01", 1.0, category)
            for basket in contents
            for category in basket
        ],
    )


def test_lift_includes_baskets_with_only_infrequent_categories(four_baskets):
    expected = [("A", category, 2, 2 / 3, 1.0, 4 / 3) for category in "BC"]
    assert_rows_equal(baskets.compute_pair_affinity(four_baskets), expected)


def test_itemsets_at_min_support_are_frequent(four_baskets):
    assert rows(
        baskets.find_frequent_itemsets(four_baskets, one_in=2, min_baskets=1),
        "categories",
        "support",
    ) == [
        ("A", 0.75),
        ("A|B", 0.5),
        ("A|C", 0.5),
        ("B", 0.5),
        ("C", 0.5),
    ]


def test_visits_per_partition_stay_bounded_as_input_grows(spark):
    for num_customers in (200, 800):
        transactions_df = stored_transactions(
            spark, [(f"c{i}", str(START), 1.0, "Books") for i in range(num_customers)]
        )
        with settings(spark, {TASK_ROWS_SETTING: "25"}):
            visits_df = timelines.sessionize_visits(transactions_df).select(
                "*", F.spark_partition_id().alias("task")
            )
            partition_sizes = Counter(row.task for row in visits_df.collect())
        assert (
            partition_sizes.total() == num_customers
            and max(partition_sizes.values()) <= 50
        )
