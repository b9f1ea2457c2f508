"""Test that erasure removes exactly the inactive customers from all four tables, even after an interrupted run."""

from datetime import date, datetime
from pathlib import Path

import pytest

from tests.support import (
    LARGE_DATA_CONF,
    create_df,
    sort_rows,
    rows,
    stopped_before_publishing,
    stored_transactions,
)
from tillhouse import schemas
from tillhouse.plans.erasure import erase_inactive_customers
from tillhouse.session import settings
from tillhouse.sources.tables import Table, read_table

CUTOFF = date(2024, 1, 1)

# All customers are synthetic. Only 7 is inactive: 8 has a purchase on the cutoff date, 9 is active only in
# the first line of a file, 10 has no valid date, and 00 is not a valid ID.
SIGNUPS = [
    ("7", "2020-01-01"),
    ("7", "2020-01-01"),
    ("8", "2020-01-01"),
    ("9", "2020-01-01"),
    ("10", "2023-02-30"),
]
PURCHASES = [
    (" 007 ", "2023-12-31 23:59:59", 0.1, "Books"),
    ("7", None, 0.2, "Books"),
    ("8", "2024-01-01", 4.0, "Toys"),
    ("00", "2021-01-01", 8.0, "Toys"),
    (None, "2021-01-01", 16.0, "Toys"),
]
PROFILE_LINES = [
    "9,Ann,Lee,a@x.example,2025-01-01",
    "07,cut off",
    "70,Bob,Ray,b@x.example,never",
    "",
]
TRANSACTION_LINES = ["t1,7,31-12-2025,1,Toys", "7", "t2,10"]
EXPECTED_ERASURES = [("7", date(2023, 12, 31), 2, 1, 1, 2, 0.3)]


@pytest.fixture
def tables(spark, tmp_path):
    def create_lines_df(lines):
        return create_df(
            spark,
            schemas.LINES_SCHEMA,
            [
                (1, line_no, datetime(2025, 1, 2), line)
                for line_no, line in enumerate(lines, 1)
            ],
        )

    profiles = [
        (customer_id, "Ann", "Lee", None, day, *day.split("-"))
        for customer_id, day in SIGNUPS
    ]
    dfs_by_table = {
        "profiles": create_df(spark, schemas.PROFILES_SCHEMA, profiles),
        "transactions": stored_transactions(spark, PURCHASES),
        "profile_lines": create_lines_df(PROFILE_LINES),
        "transaction_lines": create_lines_df(TRANSACTION_LINES),
    }
    for name, df in dfs_by_table.items():
        Table(spark, str(tmp_path / name)).replace(df)
    return {name: str(tmp_path / name) for name in (*dfs_by_table, "log")}


def assert_erased(spark, tables):
    def read_rows(name, *columns):
        return rows(read_table(spark, tables[name]), *columns)

    assert read_rows("log") == EXPECTED_ERASURES
    assert read_rows("profiles", "customer_id") == [("10",), ("8",), ("9",)]
    expected_transactions = [
        (None, 0.1),
        (None, 0.2),
        ("8", 4.0),
        ("00", 8.0),
        (None, 16.0),
    ]
    assert read_rows("transactions", "customer_id", "amount") == sort_rows(
        expected_transactions
    )
    assert read_rows("profile_lines", "line_no") == [(1,), (3,), (4,)]
    assert read_rows("transaction_lines", "line_no", "line") == [(2, "7"), (3, "t2,10")]


@pytest.mark.parametrize("route", [{}, LARGE_DATA_CONF], ids=["broadcast", "shuffled"])
def test_erases_only_inactive_customers_and_is_idempotent(spark, tables, route):
    with settings(spark, route):
        assert (
            rows(erase_inactive_customers(spark, **tables, cutoff=CUTOFF))
            == EXPECTED_ERASURES
        )
        assert rows(erase_inactive_customers(spark, **tables, cutoff=CUTOFF)) == []
    assert_erased(spark, tables)
    assert Table(spark, tables["transactions"]).version.number == 2


@pytest.mark.parametrize("stopped_at", ["transactions", "log"])
def test_interrupted_erasure_resumes_with_original_plan(spark, tables, stopped_at):
    with stopped_before_publishing(tables[stopped_at]):
        erase_inactive_customers(spark, **tables, cutoff=CUTOFF)
    assert (
        rows(erase_inactive_customers(spark, **tables, cutoff=CUTOFF))
        == EXPECTED_ERASURES
    )
    assert_erased(spark, tables)


def test_earlier_versions_are_unreadable_and_listed_for_purge(spark, tables):
    original_tables = [
        Table(spark, path) for name, path in tables.items() if name != "log"
    ]
    erase_inactive_customers(spark, **tables, cutoff=CUTOFF)
    for table in original_tables:
        with pytest.raises(ValueError, match="rewritten"):
            Table(spark, table.root.uri).read(table.version.number)
    purge_paths = Path(tables["log"], "_purge", "1.txt").read_text().splitlines()
    assert purge_paths == sorted(
        path for table in original_tables for path in table.version.folders
    )
