"""Tests that batch updates to stored tables are atomic and idempotent."""

from datetime import date

import pytest

from tests.support import (
    PROFILE_HEADER,
    TRANSACTION_HEADER,
    assert_rows_equal,
    create_df,
    rows,
    stopped_before_publishing,
    stored_transactions,
)
from tillhouse import schemas
from tillhouse.plans import gold, history, monthly, totals, upkeep
from tillhouse.sources.deliveries import read_lines
from tillhouse.sources.tables import Table, read_table

# All customers and purchases in this file are synthetic test data.
PURCHASES = [
    ("moved", "2024-01-10 10:00:00", 0.1, "Books"),
    ("stays", "2024-02-10 10:00:00", 0.2, "Books"),
    (None, "2024-03-10 10:00:00", 5.0, "Toys"),
    ("stays", None, 7.0, None),
]

BATCH = [
    TRANSACTION_HEADER,
    "t0,stays,2024-02-11 10:00:00,0.1,Books",
    "t1,stays,2024-02-10 10:00:00,-1,Books",
    "t9,new,2024-04-01 10:00:00,1500,Toys",
    "cut,off",
]

PROFILES = [
    (customer_id, "Ann", None, email, signup_date, *signup_date.split("-"))
    for customer_id, email, signup_date in [
        ("equal", "old@x.example", "2024-05-01"),
        ("newer", "old@x.example", "2024-06-01"),
        ("repeated", None, "2024-01-01"),
        ("repeated", None, "2024-01-01"),
        ("repeated", "old@x.example", "2023-01-01"),
    ]
]


@pytest.fixture
def transactions(spark, tmp_path):
    Table(spark, str(tmp_path / "transactions")).replace(
        stored_transactions(spark, PURCHASES)
    )
    return str(tmp_path / "transactions")


@pytest.fixture
def profiles(spark, tmp_path):
    Table(spark, str(tmp_path / "profiles")).replace(
        create_df(spark, schemas.PROFILES_SCHEMA, PROFILES)
    )
    return str(tmp_path / "profiles")


def test_transaction_upsert(spark, deliver, transactions):
    source = deliver(*BATCH)
    with stopped_before_publishing(transactions):
        upkeep.upsert_transactions(spark, source, transactions)
    assert rows(read_table(spark, transactions)) == rows(
        stored_transactions(spark, PURCHASES)
    )

    merged = upkeep.upsert_transactions(spark, source, transactions)
    expected_actions = {
        "t0": "replaced",
        "t1": "kept",
        "t2": "kept",
        "t3": "kept",
        "t9": "inserted",
    }
    assert_rows_equal(
        merged.select("transaction_id", "action"), expected_actions.items()
    )
    upkeep.upsert_transactions(spark, source, transactions)
    assert rows(read_table(spark, transactions)) == rows(merged.drop("action"))
    assert rows(Table(spark, transactions).side_table("quarantine").read(), "line") == [
        ("cut,off",)
    ]


def test_profile_upsert(spark, deliver, profiles):
    lines = [
        f"{customer_id},Ann,Lee,new@x.example,2024-05-01"
        for customer_id in ("equal", "newer", "unknown")
    ]
    source = deliver(PROFILE_HEADER, *lines)
    merged = upkeep.upsert_profiles(spark, source, profiles)
    assert rows(merged, "customer_id", "email", "action") == [
        ("equal", "new@x.example", "replaced"),
        ("newer", "old@x.example", "stale"),
        ("repeated", None, "kept"),
        ("unknown", "new@x.example", "inserted"),
    ]
    upkeep.upsert_profiles(spark, source, profiles)
    assert rows(read_table(spark, profiles)) == rows(merged.drop("action"))


def test_upsert_creates_missing_table(spark, deliver, target):
    merged = upkeep.upsert_transactions(spark, deliver(*BATCH), target)
    assert rows(merged, "transaction_id", "action") == [
        ("t0", "inserted"),
        ("t9", "inserted"),
    ]


def test_profile_compaction_is_atomic_and_idempotent(spark, profiles):
    with stopped_before_publishing(profiles):
        upkeep.compact_profiles(spark, profiles)
    assert_rows_equal(read_table(spark, profiles), PROFILES)
    assert rows(
        upkeep.compact_profiles(spark, profiles), "rows_before", "versions_before"
    ) == [(1, 1), (1, 1), (3, 2)]
    assert_rows_equal(
        upkeep.compact_profiles(spark, profiles),
        [(*profile, 1, 1) for profile in PROFILES[:3]],
    )
    assert_rows_equal(read_table(spark, profiles), PROFILES[:3])


def test_totals_apply_batch_exactly_once_after_interrupted_runs(
    spark, deliver, transactions, target
):
    source = deliver(*BATCH)
    for table_path in (transactions, target):
        with stopped_before_publishing(table_path):
            totals.update_customer_totals(spark, source, transactions, target)
    totals.update_customer_totals(spark, source, transactions, target)
    expected = [("new", 1500.0), ("stays", 7.3), (None, 5.0)]
    assert_rows_equal(
        read_table(spark, target).select("customer_id", "total_amount"), expected
    )
    assert_rows_equal(
        gold.totals_by(read_table(spark, transactions), "customer_id"), expected
    )


def test_totals_refresh_after_source_overwrite(spark, transactions, target):
    source_table = Table(spark, transactions)
    totals.refresh_totals(source_table, Table(spark, target), ["category"])
    source_table.replace(source_table.read().filter("amount > 1"))
    refreshed = totals.refresh_totals(
        source_table, Table(spark, target), ["category"]
    ).read()
    assert_rows_equal(
        refreshed.select("category", "total_amount"), [("Toys", 5.0), (None, 7.0)]
    )


def test_monthly_refresh_rewrites_only_affected_partitions(spark, deliver, target):
    def get_partition_paths():
        return {
            path.rpartition("=")[2]: path
            for path in Table(spark, target).plain_folders()
        }

    monthly.write_monthly(stored_transactions(spark, PURCHASES), target)
    source = deliver(*BATCH)
    paths_before = get_partition_paths()
    with stopped_before_publishing(target):
        monthly.refresh_months(spark, source, target)
    assert rows(monthly.refresh_months(spark, source, target)) == [
        ("2024-01", 1, 0, 0.0, True),
        ("2024-02", 1, 2, 0.3, True),
        ("2024-03", 1, 1, 5.0, False),
        ("2024-04", 0, 1, 1500.0, True),
        ("undated", 1, 1, 7.0, False),
    ]
    assert {
        month for month, _ in paths_before.items() & get_partition_paths().items()
    } == {"2024-03", "undated"}

    refreshed = rows(read_table(spark, target))
    monthly.refresh_months(spark, source, target)
    assert rows(read_table(spark, target)) == refreshed


def test_late_arriving_record_splits_history_version(spark, deliver, target):
    def merge_batch(*lines):
        merged = history.merge_into_history(
            read_lines(spark, deliver(PROFILE_HEADER, *lines)), target
        )
        return rows(
            merged, "customer_id", "version", "last_name", "valid_from", "valid_to"
        )

    january, february, march = (date(2024, month, 1) for month in (1, 2, 3))
    unchanged_row = ("2", 1, "Ray", january, None)
    assert merge_batch(
        "1,Ann,Lee,,2024-01-01", "1,Ann,Lee,,2024-03-01", "2,Bob,Ray,,2024-01-01"
    ) == [
        ("1", 1, "Lee", january, None),
        unchanged_row,
    ]
    for _ in range(2):
        assert merge_batch("1,Ann,Kay,,2024-02-01") == [
            ("1", 1, "Lee", january, february),
            ("1", 2, "Kay", february, march),
            ("1", 3, "Lee", march, None),
            unchanged_row,
        ]
