"""Test the gold-layer aggregates and the daily pipeline that produces them."""

import gzip
from datetime import date
from pathlib import Path

import pytest

from tests.samples import (
    CLEAN_PROFILES,
    CLEAN_TRANSACTIONS,
    CUSTOMER_TOTALS,
    PROFILE_LINES,
    SPENDING,
    TRANSACTION_LINES,
)
from tests.support import (
    assert_rows_equal,
    read_files_recursively,
    create_df,
    rows,
    stopped_before_publishing,
    write_text_file,
)
from tillhouse import schemas
from tillhouse.plans import gold
from tillhouse.plans.daily import DailyRun, run_daily
from tillhouse.plans.silver import UnreadableLinesError
from tillhouse.sources.tables import Table, read_table

DAY = date(2025, 7, 1)


@pytest.fixture
def views(spark):
    create_df(spark, schemas.PROFILES_SCHEMA, CLEAN_PROFILES).createOrReplaceTempView(
        "profiles"
    )
    create_df(
        spark, schemas.TRANSACTIONS_SCHEMA, CLEAN_TRANSACTIONS
    ).createOrReplaceTempView("transactions")
    return "profiles", "transactions"


@pytest.fixture
def source(tmp_path):
    write_text_file(tmp_path / "source/profile/a.csv", *PROFILE_LINES)
    write_text_file(tmp_path / "source/transaction/a.csv", *TRANSACTION_LINES[:8])
    write_text_file(
        tmp_path / "source/transaction/b.csv",
        TRANSACTION_LINES[0],
        *TRANSACTION_LINES[8:],
        "cut,off"
    )
    write_text_file(
        tmp_path / "source/readme.txt", *TRANSACTION_LINES[:1], "t1,1,2024-01-05,7,Zoo"
    )
    return str(tmp_path / "source")


def test_spending_is_sorted_descending_with_nulls_last(spark, views, target):
    report = gold.publish_spending(spark, *views, target)
    assert_rows_equal(report, SPENDING)
    assert [row.total_spending for row in report.collect()] == [
        1000000.0,
        2000.01,
        20.25,
        20.0,
        1.1,
        *[None] * 5,
    ]


def test_duplicate_profile_doubles_spending(spark, views):
    profiles, transactions = map(spark.table, views)
    expected = [(*row[:-1], row[-1] and 2 * row[-1]) for row in SPENDING]
    assert_rows_equal(
        gold.customer_spending(profiles.union(profiles), transactions), expected
    )


def test_publish_spending_accepts_custom_sql(spark, views, target):
    report_sql = """
        SELECT last_name, sum(amount) AS total_spending
        FROM {profiles} JOIN {transactions} USING (customer_id)
        WHERE is_large_transaction
        GROUP BY last_name
    """
    assert rows(gold.publish_spending(spark, *views, target, report_sql)) == [
        ("Doe", 1000000.0),
        ("Lee-Kay", 1000.01),
    ]


def test_publish_totals_groups_by_given_column_and_overwrites_target(
    spark, views, target
):
    assert_rows_equal(
        gold.publish_totals(spark, "transactions", "customer_id", target),
        CUSTOMER_TOTALS.items(),
    )
    gold.publish_totals(spark, "transactions", "month", target)
    assert rows(read_table(spark, target)) == [
        ("01", 2000.01),
        ("02", 1000007.5),
        ("03", 1033.85),
    ]


def assert_run_complete(spark, run):
    assert_rows_equal(read_table(spark, run.profiles), CLEAN_PROFILES)
    assert_rows_equal(read_table(spark, run.transactions), CLEAN_TRANSACTIONS)
    assert_rows_equal(read_table(spark, run.spending), SPENDING)
    assert_rows_equal(read_table(spark, run.customer_totals), CUSTOMER_TOTALS.items())
    assert_rows_equal(
        read_table(spark, run.category_totals),
        [(row[4], row[3]) for row in CLEAN_TRANSACTIONS],
    )
    assert rows(Table(spark, run.transactions).side_table("quarantine").read()) == [
        ("transaction/b.csv", 9, "short", "cut,off")
    ]


def test_daily_run_is_idempotent_and_next_day_loads_new_data(spark, source, target):
    assert_run_complete(spark, run_daily(spark, source, target, DAY))
    files_before_rerun = read_files_recursively(Path(target))
    run_daily(spark, source, target, DAY)
    assert read_files_recursively(Path(target)) == files_before_rerun

    write_text_file(
        Path(source, "transaction/c.csv"),
        TRANSACTION_LINES[0],
        "t30,4,2024-04-01,2.5,Food",
    )
    next_run = run_daily(spark, source, target, date(2025, 7, 2))
    assert_rows_equal(
        read_table(spark, next_run.customer_totals),
        [*CUSTOMER_TOTALS.items(), ("4", 2.5)],
    )


def test_interrupted_run_resumes_without_repeating_completed_steps(
    spark, source, target
):
    run = DailyRun(spark, target, DAY)
    steps = [
        "raw.files",
        "silver.profiles",
        "silver.transactions",
        "gold.category_totals",
        "gold.customer_totals",
    ]
    for table, completed_count in {
        run.raw: 0,
        run.transactions: 2,
        run.spending: 5,
    }.items():
        with stopped_before_publishing(table):
            run_daily(spark, source, target, DAY)
        assert run.finished_steps() == sorted(steps[:completed_count])
        assert not Table(spark, table).exists()
    assert_run_complete(spark, run_daily(spark, source, target, DAY))
    assert {path.name for path in Path(target).rglob("_versions/*.json")} == {
        "0000000001.json"
    }


def test_daily_run_rejects_compressed_source_file(spark, source, target):
    Path(source, "profile/b.csv.gz").write_bytes(
        gzip.compress(Path(source, "profile/a.csv").read_bytes())
    )
    with pytest.raises(Exception, match="profile/b.csv.gz is compressed"):
        run_daily(spark, source, target, DAY)


def test_silver_failure_aborts_run_before_gold(spark, source, target):
    with pytest.raises(UnreadableLinesError):
        run_daily(spark, source, target, DAY, strict=True)
    assert not Path(target, "gold").exists()
