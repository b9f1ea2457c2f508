"""Test report edge cases on small synthetic inputs against hand-computed results."""

from datetime import date, datetime, timedelta

import pytest

from tests.awkward import write_snapshot
from tests.support import PROFILE_HEADER, assert_rows_equal
from tillhouse import catalog

NOON = datetime(2025, 3, 31, 12)


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a named query on a snapshot containing only the given rows."""
    return lambda name, **tables: catalog.queries()[name](
        spark, write_snapshot(tmp_path, tables)
    )


def file(file_id, *lines, landed_at=NOON):
    return [
        (file_id, line_no, landed_at, line)
        for line_no, line in enumerate(["h,h,h,h,h", *lines], start=1)
    ]


def profiles(*versions):
    """Build profile rows from (customer_id, signup_date, email), reusing the email as the first name."""
    return [
        (customer_id, email, "Lee", email, signup_date, "", "", "")
        for customer_id, signup_date, email in versions
    ]


def make_transactions(*purchases):
    """From (customer_id, transaction_date, amount, category)."""
    date_parts = [(row[1] or "").split("-") for row in purchases]
    return [
        (
            f"t{i}",
            *row,
            row[2] > 1000,
            *(date_parts[i] if len(date_parts[i]) == 3 else [None] * 3),
        )
        for i, row in enumerate(purchases)
    ]


def test_schema_inference_widens_only_within_numeric_or_temporal_types(report):
    lines = file(
        1,
        "+1,1,2024-02-29,2023-02-29,,7",
        f"{'9' * 18}, 2,2024-01-01 23:59:59,2024-01-01,",
        "short,x",
    )
    lines += file(2, f"{'9' * 19},1,2024-01-01,NaN,1e3", "1,2024-01-01,,1,")
    expected = {
        1: [
            (2, "bigint"),
            (2, "double"),
            (2, "timestamp"),
            (2, "string"),
            (0, "string"),
        ],
        2: [(2, "double"), (2, "string"), (1, "date"), (2, "string"), (1, "double")],
    }
    assert_rows_equal(
        report("feed_schema_detection", profile_lines=lines),
        [
            ("profile", file_id, i, *field)
            for file_id in expected
            for i, field in enumerate(expected[file_id], 1)
        ],
    )


def test_header_drift_reports_first_matching_status(report):
    cases = [
        (f"﻿ {PROFILE_HEADER.upper()}", "ok", ""),
        (f"{PROFILE_HEADER},", "extra_columns", ""),
        (f"note,{PROFILE_HEADER}", "reordered", ""),
        (
            "email,customer_id,\tlast_name",
            "missing_columns",
            "first_name,last_name,signup_date",
        ),
        ("", "no_header", PROFILE_HEADER),
        (None, "empty", None),
    ]
    lines = [
        (i, 2 if header is None else 1, NOON, header or "")
        for i, (header, _, _) in enumerate(cases)
    ]
    raw_files = [(i, f"f{i}", "profile", NOON) for i in range(len(cases))]
    result_df = report(
        "header_drift_check",
        raw_files=raw_files,
        profile_lines=lines + file(99),
        transaction_lines=file(5),
    )
    assert_rows_equal(
        result_df, [(i, "profile", *case[1:]) for i, case in enumerate(cases)]
    )


def test_byte_identical_files_are_duplicates_of_earliest_upload(report):
    later = NOON + timedelta(seconds=1.9)
    uploads = [
        ("b", NOON, "é\n"),
        ("Z", NOON, "é\n"),
        ("A", later, "é\n"),
        ("crlf", later, "é\r\n"),
    ]
    uploads += [("empty", NOON, ""), ("empty too", later, "")]
    result_df = report(
        "redelivered_files",
        source_objects=[(name, None, ts, content) for name, ts, content in uploads],
    )
    assert_rows_equal(result_df, [("A", "Z", 3, 1), ("b", "Z", 3, 0)])


def test_delivery_calendar_includes_every_day_for_both_feeds(report):
    day1, day2, day3 = (date(2025, 3, day) for day in (29, 30, 31))
    raw_files = [
        (1, "a", "profile", datetime(2025, 3, 29, 23, 59, 59)),
        (2, "b", "profile", datetime(2025, 3, 29)),
    ]
    lines = file(1, "", "x") + file(2) + file(3, "of the other feed")
    assert_rows_equal(
        report(
            "delivery_calendar",
            raw_files=[*raw_files, (3, "c", "transaction", NOON)],
            profile_lines=lines,
        ),
        [
            ("profile", day1, 2, 1, 2, 0),
            ("profile", day2, 0, 0, 0, 1),
            ("profile", day3, 0, 0, 0, 2),
            ("transaction", day1, 0, 0, 0, None),
            ("transaction", day2, 0, 0, 0, None),
            ("transaction", day3, 1, 1, 0, 0),
        ],
    )


def test_late_arrival_report_buckets_first_arrivals_at_boundaries(report):
    dated_lines = [
        f"{days},1,{NOON.date() - timedelta(days)},x,x"
        for days in (-1, 0, 1, 2, 7, 8, 30, 31)
    ]
    lines = file(2, *dated_lines, "u,1,2025-02-30,5,x") + file(
        1, "u,1,2025-03-31,5,x", landed_at=NOON + timedelta(1)
    )
    buckets = [
        ("future", 1, -1),
        ("on_time", 2, 1),
        ("week", 2, 7),
        ("month", 2, 30),
        ("older", 1, 31),
    ]
    expected = [(NOON.date(), *bucket) for bucket in [*buckets, ("undated", 1, None)]]
    assert_rows_equal(report("late_arrival_report", transaction_lines=lines), expected)


def test_load_reconciliation_accounts_for_every_line(report):
    lines = file(
        1,
        "a,1,1-2-3,1000000,x",
        "b,1,1-2-3,5,x",
        "c,1,1-2-3,1000000.01,x",
        "d,1,1-2-3,5",
    )
    lines += file(2, "a,1,1-2-3,1000000,x") + file(9, "b,1,1-2-3,5,y")
    raw_files = [(file_id, f"f{file_id}", "transaction", NOON) for file_id in (1, 2, 3)]
    result_df = report(
        "file_load_reconciliation", raw_files=raw_files, transaction_lines=lines
    )
    assert_rows_equal(
        result_df,
        [(1, 4, 1, 1, 1, 1, 1e6), (2, 1, 0, 1, 0, 0, 0.0), (3, 0, 0, 0, 0, 0, 0.0)],
    )


def test_duplicate_conflicts_are_detected_on_raw_text(report):
    lines = file(1, ",1,d,5.0,x", ",1,d,5.00,X", "a,1,d,5,x", "alone,1,d,5,x")
    lines += file(2, ",1,d,5.0,x", "a,1,d,5,x,extra")
    result_df = report("transaction_copy_conflicts", transaction_lines=lines)
    assert_rows_equal(result_df, [("", 3, 2, 2, "amount,category"), ("a", 2, 2, 1, "")])


def test_dedup_rule_impact_compares_max_raw_category_with_latest_date(report):
    conflicting_lines = [
        "a,1,2025-01-01,5,books",
        "a,1,2025-01-02,-5,Toys",
        "a,1,2025-01-02,7, zoo",
    ]
    result_df = report(
        "dedup_rule_impact",
        transaction_lines=file(
            1, *conflicting_lines, "b,1,2025-01-01,5,A", "b,1,2025-01-01,6,B"
        ),
    )
    assert_rows_equal(
        result_df, [("a", "2025-01-01", "books", 5.0, "2025-01-02", "Toys", None)]
    )


def test_profile_falls_back_only_if_top_ranked_version_is_invalid(report):
    lines = [
        "1,A,L,NULL,2024-01-01",
        "1,A,L,null,2024-01-01",
        "2,B,L,,2024-9-1",
        "2,B,L,null,2024-10-1",
        "3,C,L,c,2024",
    ]
    assert_rows_equal(
        report("profile_last_valid_version", profile_lines=file(1, *lines)),
        [
            ("1", "A", "L", "NULL", "2024-01-01", True),
            ("2", "B", "L", "", "2024-9-1", False),
        ],
    )


def test_column_profile_distinguishes_null_from_empty_string(report):
    transactions = make_transactions(
        *[
            (None, None, 1.0, category)
            for category in (None, None, None, "", "b", "b", "NULL", "NULL", "ééé")
        ]
    )
    result_df = report("stored_column_profile", stored_transactions=transactions)
    assert_rows_equal(
        result_df.filter("column_name IN ('category', 'transaction_date')").drop(
            "table_name"
        ),
        [
            ("category", 9, 3, 1, 4, "", "ééé", 4, "NULL", 2),
            ("transaction_date", 9, 9, 0, 0, None, None, None, None, 0),
        ],
    )


def test_orphan_maps_to_smallest_id_with_same_normalized_form(report):
    transactions = make_transactions(
        *[
            (customer_id, None, 0.1, "x")
            for customer_id in (" 07 ", " 07 ", "7", "00", "0 7", "", None)
        ]
    )
    profile_rows = profiles(
        *[(customer_id, "2024-01-01", "") for customer_id in ("7", "007", "007", "0")]
    )
    result_df = report(
        "orphan_transactions",
        stored_transactions=transactions,
        stored_profiles=profile_rows,
    )
    assert_rows_equal(
        result_df,
        [(" 07 ", 2, 0.2, "007"), ("00", 1, 0.1, None), ("0 7", 1, 0.1, None)],
    )


def test_rollup_distinguishes_null_keys_from_subtotals(report):
    transactions = make_transactions(
        ("1", "2024-3-1", 1000.0, "x"),
        ("1", "2024-03-1", 1000.5, "x"),
        ("", None, 2.0, "x"),
    )
    small = (1, 1000.0, 0, 0.0, 1)
    large = (1, 1000.5, 1, 1000.5, 1)
    undated = (1, 2.0, 0, 0.0, 0)
    assert_rows_equal(
        report("spend_calendar_rollup", stored_transactions=transactions),
        [
            ("day", "2024", "3", "1", *small),
            ("day", "2024", "03", "1", *large),
            ("month", "2024", "3", None, *small),
            ("month", "2024", "03", None, *large),
            ("year", "2024", None, None, 2, 2000.5, 1, 1000.5, 1),
            *[
                (level, None, None, None, *undated)
                for level in ("day", "month", "year")
            ],
            ("all", None, None, None, 3, 2002.5, 1, 1000.5, 1),
        ],
    )


def test_pivot_distinguishes_zero_total_from_missing_month(report):
    transactions = make_transactions(
        (None, "2024-01-31", 0.004, None),
        ("1", "2024-12-01", 0.004, None),
        ("1", "2024-02-29", 0.0, ""),
        ("1", "x", 9.0, ""),
    )
    assert_rows_equal(
        report("category_month_pivot", stored_transactions=transactions),
        [
            (None, 2024, 0.0, *[None] * 10, 0.0, 0.01),
            ("", 2024, None, 0.0, *[None] * 10, 0.0),
        ],
    )


def test_growth_is_null_when_comparison_month_is_missing(report):
    totals = {
        "2023-03": 5.0,
        "2024-01": 7.0,
        "2024-03": 10.0,
        "2024-04": 0.0,
        "2024-05": 1.0,
    }
    transactions = make_transactions(
        *[("1", f"{month}-15", total, None) for month, total in totals.items()],
        ("1", "2024-03-01", 30.0, ""),
    )
    assert_rows_equal(
        report("category_monthly_growth", stored_transactions=transactions),
        [
            (None, date(2023, 3, 1), 5.0, None, None, 1.0),
            (None, date(2024, 1, 1), 7.0, None, None, 1.0),
            (None, date(2024, 3, 1), 10.0, None, 2.0, 0.25),
            (None, date(2024, 4, 1), 0.0, 0.0, None, None),
            (None, date(2024, 5, 1), 1.0, None, None, 1.0),
            ("", date(2024, 3, 1), 30.0, None, None, 0.75),
        ],
    )


def test_top_customers_breaks_ties_by_lexicographic_id(report):
    transactions = make_transactions(
        *[(str(i), None, 5.0, "Toys") for i in range(1, 12)],
        ("", None, 9.0, "Toys"),
        ("1", None, 9.0, ""),
    )
    profile_rows = profiles(
        ("1", "2024-01-01", "old"),
        ("1", "2024-01-02", "new"),
        ("1", "2024-01-02", None),
    )
    ranked_ids = enumerate(["10", "11", "2", "3", "4", "5", "6", "7", "8"], start=2)
    assert_rows_equal(
        report(
            "top_customers_per_category",
            stored_transactions=transactions,
            stored_profiles=profile_rows,
        ),
        [
            ("Toys", 1, "1", "new", "Lee", 1, 5.0),
            *[("Toys", *ranked_id, None, None, 1, 5.0) for ranked_id in ranked_ids],
        ],
    )


def test_equal_values_get_equal_rfm_scores(report):
    purchases = [
        ("a", 1, 0.3),
        ("b", 1, 0.1),
        ("b", 1, 0.2),
        ("c", 2, 5.0),
        ("d", 3, 0.0),
        ("", 4, 1.0),
    ]
    transactions = make_transactions(
        *[
            (customer_id, f"2024-01-0{day}", amount, "x")
            for customer_id, day, amount in purchases
        ],
        ("d", None, 99.0, "x"),
    )
    assert_rows_equal(
        report("customer_rfm_scores", stored_transactions=transactions).drop(
            "last_purchase"
        ),
        [
            ("a", 1, 0.3, 1, 1, 2),
            ("b", 2, 0.3, 1, 4, 2),
            ("c", 1, 5.0, 3, 1, 4),
            ("d", 1, 0.0, 4, 1, 1),
        ],
    )


def test_retention_uses_calendar_months_and_includes_non_buyers(report):
    profile_rows = profiles(
        ("1", "2023-12-31", ""),
        ("1", "2024-06-01", ""),
        ("2", "2023-12-01", ""),
        ("3", "2023-12-32", ""),
    )
    days = ["2023-11-30", "2023-12-01", "2024-01-01", "2024-01-31", "2024-03-01"]
    transactions = make_transactions(
        *[("1", day, 1.0, "x") for day in days], ("3", "2024-01-01", 1.0, "x")
    )
    assert_rows_equal(
        report(
            "signup_cohort_retention",
            stored_transactions=transactions,
            stored_profiles=profile_rows,
        ),
        [
            (date(2023, 12, 1), months, 2, 1, 0.5, total)
            for months, total in ((0, 1.0), (1, 2.0), (3, 1.0))
        ],
    )


def test_days_to_first_purchase_boundaries_and_even_count_median(report):
    delays = [
        ("a", -1),
        ("a", 0),
        ("b", 7),
        ("c", 8),
        ("d", 30),
        ("e", 31),
        ("f", 40),
        ("g", -1),
    ]
    profile_rows = profiles(
        *[(customer_id, "2024-01-01", "") for customer_id, _ in delays],
        ("h", "2024-02-29", ""),
    )
    transactions = make_transactions(
        *[
            (customer_id, str(date(2024, 1, 1) + timedelta(days)), 1.0, "x")
            for customer_id, days in delays
        ]
    )
    assert_rows_equal(
        report(
            "signup_to_first_purchase",
            stored_transactions=transactions,
            stored_profiles=profile_rows,
        ),
        [(date(2024, 1, 1), 7, 6, 2, 4, 19.0), (date(2024, 2, 1), 1, 0, 0, 0, None)],
    )


def test_email_reachability_validates_only_current_email(report):
    emails = [
        " A@X.Example ",
        "b+c@x.example",
        None,
        "",
        " NULL",
        "a@x",
        "a@x..example",
        "é@x.example",
        "a@x.example\n",
    ]
    profile_rows = profiles(
        *[(str(i), "2024-01-02", email) for i, email in enumerate(emails)],
        ("2", "2024-01-01", "a@y.example"),
    )
    result_df = report(
        "email_reachability",
        stored_profiles=profile_rows,
        stored_transactions=make_transactions(("2", None, 4.0, "x")),
    )
    assert_rows_equal(
        result_df,
        [
            ("valid", "x.example", 2, 0.0),
            ("missing", None, 3, 4.0),
            ("malformed", None, 4, 0.0),
        ],
    )
