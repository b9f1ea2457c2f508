"""Tests for loading the silver tables from text files."""

import pytest

from tests.samples import (
    CLEAN_PROFILES,
    CLEAN_TRANSACTIONS,
    PROFILE_LINES,
    TRANSACTION_LINES,
)
from tests.support import (
    PROFILE_HEADER,
    TRANSACTION_HEADER,
    assert_rows_equal,
    create_df,
    rows,
    stopped_before_publishing,
)
from tillhouse.feeds import PROFILE
from tillhouse.plans import headers, silver
from tillhouse.sources.tables import SchemaMismatchError, Table, read_table

# Deliberately malformed synthetic transaction lines, mapped to their expected quarantine reason.
INVALID_LINE_REASONS = {
    "": "short",
    "t1,1,2024-01-01": "short",
    "t21,1,2024-01-01 00:00:00,nan,X,extra,": "bad_amount",
    "t22,1,2024,5,X": "bad_date",
}


def read_quarantine(spark, target):
    return Table(spark, target).side_table("quarantine").read().select("line", "reason")


def test_load_profiles_applies_cleaning_rules(spark, deliver, target):
    assert_rows_equal(
        silver.load_profiles(spark, deliver(*PROFILE_LINES), target, strict=True),
        CLEAN_PROFILES,
    )


def test_load_transactions_applies_cleaning_rules(spark, deliver, target):
    assert_rows_equal(
        silver.load_transactions(
            spark, deliver(*TRANSACTION_LINES), target, strict=True
        ),
        CLEAN_TRANSACTIONS,
    )


def test_line_order_and_duplicates_do_not_affect_result(spark, deliver, target):
    source = deliver(TRANSACTION_HEADER, *TRANSACTION_LINES[:0:-1] * 3)
    assert_rows_equal(
        silver.load_transactions(spark, source, target), CLEAN_TRANSACTIONS
    )


def test_can_deduplicate_by_latest_transaction_date(spark, deliver, target):
    loaded_df = silver.load_transactions(
        spark, deliver(*TRANSACTION_LINES), target, decide_by="transaction_date"
    )
    assert rows(
        loaded_df.filter("transaction_id in ('t8', 't11')"), "transaction_id", "amount"
    ) == [("t8", 5.5)]
    assert rows(read_quarantine(spark, target)) == [
        ("t11,12,2024-03-05 00:00:00,abc,Aaa", "bad_amount")
    ]
    with pytest.raises(ValueError, match="decided by"):
        silver.load_transactions(
            spark, deliver(*TRANSACTION_LINES), target, decide_by="year"
        )


def test_malformed_lines_are_quarantined_verbatim_and_reload_replaces_both_tables(
    spark, deliver, target
):
    source = deliver(*TRANSACTION_LINES, *INVALID_LINE_REASONS, "")
    for _ in range(2):
        assert_rows_equal(
            silver.load_transactions(spark, source, target), CLEAN_TRANSACTIONS
        )
        assert_rows_equal(
            read_quarantine(spark, target),
            [*INVALID_LINE_REASONS.items(), ("", "short")],
        )
    assert (
        rows(silver.load_transactions(spark, deliver(TRANSACTION_HEADER), target)) == []
    )
    assert rows(read_quarantine(spark, target)) == []


def test_strict_mode_failure_and_interrupted_load_preserve_existing_table(
    spark, deliver, target
):
    silver.load_transactions(spark, deliver(*TRANSACTION_LINES), target)
    for line, reason in INVALID_LINE_REASONS.items():
        with pytest.raises(silver.UnreadableLinesError, match=f"line 2 .*{reason}"):
            silver.load_transactions(
                spark, deliver(TRANSACTION_HEADER, line), target, strict=True
            )
    with stopped_before_publishing(target):
        silver.load_transactions(
            spark, deliver(TRANSACTION_HEADER, *INVALID_LINE_REASONS), target
        )
    assert_rows_equal(read_table(spark, target), CLEAN_TRANSACTIONS)
    assert rows(read_quarantine(spark, target)) == []


def test_load_all_transactions_keeps_valid_duplicates(spark, deliver, target):
    source = deliver(
        TRANSACTION_HEADER,
        "a,1,2024-01-01,5,X",
        "a,1,2024-01-01,5,X",
        "a,1,2024-01-01,-5,Y",
        *INVALID_LINE_REASONS,
    )
    assert (
        rows(
            silver.load_all_transactions(spark, source, target),
            "transaction_id",
            "amount",
        )
        == [("a", 5.0)] * 2
    )
    assert_rows_equal(read_quarantine(spark, target), INVALID_LINE_REASONS.items())


def test_latest_transaction_is_selected_by_parsed_timestamp(spark, deliver, target):
    source = deliver(
        TRANSACTION_HEADER,
        "a1,1,2024-9-1 9:00:00,1,X",
        "a2,1,2024-10-01 10:00:00,2,X",
        "a3,1,2025-01-01,3,X",
        "a5,tied,2024-06-01 00:00:00,5,X",
        "a6,tied,2024-6-1 0:0:0,6,X",
        "a7,refunded,2024-06-01 00:00:00,7,X",
        "a8,refunded,2024-06-02 00:00:00,-7,X",
    )
    latest_df = silver.load_latest_transactions(spark, source, target)
    assert rows(latest_df, "transaction_id", "customer_id") == [
        ("a2", "1"),
        ("a5", "tied"),
    ]
    assert rows(read_quarantine(spark, target)) == [("a3,1,2025-01-01,3,X", "bad_date")]


def test_repeated_append_duplicates_rows_but_quarantines_each_line_once(
    spark, deliver, target
):
    source = deliver(*PROFILE_LINES, "20,Ann,Lee")
    for run_count in (1, 2):
        assert_rows_equal(
            silver.append_profiles(spark, source, target), CLEAN_PROFILES * run_count
        )
        assert rows(read_quarantine(spark, target)) == [("20,Ann,Lee", "short")]


def test_append_rejects_schema_mismatch(spark, deliver, target):
    Table(spark, target).replace(create_df(spark, "customer_id bigint", [(1,)]))
    with pytest.raises(SchemaMismatchError):
        silver.append_profiles(spark, deliver(*PROFILE_LINES), target)


@pytest.mark.parametrize(
    "lines",
    [
        [PROFILE_HEADER, "3,Cy,Doe,,2024-02-02"],
        [PROFILE_HEADER.replace("customer_id", "number"), "3,Cy,Doe,,2024-02-02"],
        [
            "\ufeffChannel, SIGNUP_DATE,email,last_name,first_name,customer_id",
            "web,2024-02-02,,Doe,Cy,3",
        ],
        ["3,Cy,Doe,,2024-02-02"],
    ],
    ids=["standard", "renamed", "reordered", "no header"],
)
def test_load_by_header_handles_header_variants(spark, deliver, target, lines):
    assert rows(
        headers.load_by_header(spark, deliver(*lines), target, PROFILE, strict=True)
    ) == [CLEAN_PROFILES[1]]
