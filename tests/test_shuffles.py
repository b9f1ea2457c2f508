"""Test shuffle volume of full-table reports and edge-case consistency across execution paths, using synthetic data."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, create_df
from tillhouse import schemas
from tillhouse.analytics.periods import compute_calendar_rollup
from tillhouse.operators.skew import HOT_KEY_ROWS_SETTING
from tillhouse.plans.backfill import spending_history
from tillhouse.quality.duplicates import compare_dedup_rules
from tillhouse.session import settings

ROW_COUNT = 6000


@pytest.fixture(
    params=["1000", "3", "1"],
    ids=["no key is hot", "some keys are hot", "all keys are hot"],
)
def any_route(request, spark):
    with settings(spark, {HOT_KEY_ROWS_SETTING: request.param}):
        yield


@pytest.fixture
def shuffled(spark):
    """Yield a function that runs a report and sums a metric over its shuffles. The hot-key threshold is 500 rows."""

    def sum_shuffle_metric(node, metric):
        child_total = sum(
            sum_shuffle_metric(node.children().apply(i), metric)
            for i in range(node.children().size())
        )
        return child_total + (
            node.metrics().apply(metric).value() if node.nodeName() == "Exchange" else 0
        )

    def measure_shuffle(report_df, metric="shuffleRecordsWritten"):
        report_df.collect()
        return sum_shuffle_metric(
            report_df._jdf.queryExecution().executedPlan(), metric
        )

    with settings(
        spark, {"spark.sql.adaptive.enabled": "false", HOT_KEY_ROWS_SETTING: "500"}
    ):
        yield measure_shuffle


def generate_lines(spark, *field_exprs):
    """Generate lines spread over five landing dates. Each field is a SQL expression over the line's ``id``."""
    metadata_exprs = [
        "1L AS file_id",
        "id + 2 AS line_no",
        "timestamp_seconds(id % 5 * 86400) AS landed_at",
    ]
    field_cols = [F.expr(expr).cast("string") for expr in field_exprs]
    return spark.range(ROW_COUNT, numPartitions=2).select(
        *map(F.expr, metadata_exprs), F.concat_ws(",", *field_cols).alias("line")
    )


def many_profiles(spark, key_expr):
    return generate_lines(
        spark, key_expr, "'Ann'", "'Lee'", "concat(id, '@example.com')", "'2024-01-01'"
    )


def generate_transaction_lines(spark, key_expr, *extra_exprs):
    return generate_lines(
        spark,
        key_expr,
        "id % 7",
        "date_from_unix_date(id % 999)",
        "id",
        "concat('c', id)",
        *extra_exprs,
    )


def create_lines_df(spark, *lines):
    """Create a lines DataFrame from (landing day in January 2025, line) tuples."""
    return create_df(
        spark,
        schemas.LINES_SCHEMA,
        [(i, 2, datetime(2025, 1, day), line) for i, (day, line) in enumerate(lines)],
    )


def period(customer_id, start_day, end_day, email, total):
    return (
        customer_id,
        date(2025, 1, start_day),
        end_day and date(2025, 1, end_day),
        email,
        total,
    )


def test_history_shuffles_each_line_once(spark, shuffled):
    assert (
        shuffled(
            spending_history(
                many_profiles(spark, "id"), generate_transaction_lines(spark, "id")
            )
        )
        < 2.1 * ROW_COUNT
    )


def test_history_preaggregates_hot_keys_before_shuffle(spark, shuffled):
    assert (
        shuffled(
            spending_history(
                many_profiles(spark, "1"), generate_transaction_lines(spark, "''")
            )
        )
        < 100
    )


def test_history_partition_count_scales_with_input_size(spark):
    with settings(spark, {"spark.tillhouse.taskRows": str(ROW_COUNT // 20)}):
        assert (
            spending_history(
                many_profiles(spark, "id"), generate_transaction_lines(spark, "id")
            ).rdd.getNumPartitions()
            == 20
        )


def test_history_does_not_shuffle_extra_fields(spark, shuffled):
    base_df = generate_transaction_lines(spark, "id")
    wide_df = generate_transaction_lines(spark, "id", "repeat('note', 100)")
    sizes = [
        shuffled(spending_history(many_profiles(spark, "id"), sales_df), "dataSize")
        for sales_df in (base_df, wide_df)
    ]
    assert sizes[0] == sizes[1]


def test_history_handles_duplicate_and_malformed_lines(spark, any_route):
    malformed = [(1, None), (1, None), (1, None), (1, ""), (1, "1,short")]
    profiles = [
        *[(1, "1,A,L,a,2024-01-01")] * 2,
        (2, "1,Z,Z,a,2024-01-01"),
        (3, "1,A,L,b,2024-02-01"),
        (3, "1,A,L,c,2024-02-01,extra"),
        (4, "1,A,L,stale,2023-01-01"),
        (5, "1,A,L,null,2024-03-01"),
        (2, ",A,L,,2024-01-01"),
    ]
    sales = [
        *[(1, "t,1,1-2-3,5,A")] * 2,
        (3, "t,1,1-2-3,6,B"),
        (3, "t,,1-2-3,7,C,extra"),
        (4, "t,1,1-2-3,8,A"),
        (6, "t,,1-2-3,NaN,D"),
        (4, ",1,1-2-3,0,"),
        (4, "u,no profile,1-2-3,9,A"),
    ]
    assert_rows_equal(
        spending_history(
            create_lines_df(spark, *profiles, *malformed),
            create_lines_df(spark, *sales, *malformed),
        ),
        [
            period("1", 1, 3, "a", 5.0),
            period("1", 3, 4, "c", None),
            period("1", 4, 5, "c", 0.0),
            period("", 2, 3, "", None),
            period("", 3, 6, "", 7.0),
            period("", 6, None, "", None),
        ],
    )


def test_history_handles_empty_feed(spark):
    profiles_df = create_lines_df(spark, (1, "1,A,L,a,2024-01-01"))
    sales_df = create_lines_df(spark, (1, "t,1,1-2-3,5,A"))
    assert_rows_equal(
        spending_history(profiles_df, create_lines_df(spark, (1, ""))),
        [period("1", 1, None, "a", None)],
    )
    assert_rows_equal(spending_history(create_lines_df(spark), sales_df), [])


def test_history_decodes_non_utf8_ids_consistently_with_loader(spark, any_route):
    # Encoded as Latin-1, both synthetic IDs are invalid UTF-8, so they decode to the same replacement character.
    sales_df = create_lines_df(spark, (1, "é,1,1-2-3,5,A"), (1, "è,1,1-2-3,7,B"))
    sales_df = sales_df.withColumn(
        "line", F.encode("line", "ISO-8859-1").cast("string")
    )
    assert_rows_equal(
        spending_history(create_lines_df(spark, (1, "1,A,L,a,2024-01-01")), sales_df),
        [period("1", 1, None, "a", 7.0)],
    )


def generate_stored_transactions(spark, customer_expr):
    """Generate stored transactions on twelve dates. The customer ID is a SQL expression over the row's ``id``."""
    column_exprs = {
        "customer_id": customer_expr,
        "year": "id % 2",
        "month": "id div 2 % 2",
        "day": "id % 3",
    }
    columns = [
        f"cast({expr} AS string) AS {name}" for name, expr in column_exprs.items()
    ]
    return spark.range(ROW_COUNT, numPartitions=2).selectExpr(
        *columns, "5d AS amount", "false AS is_large_transaction"
    )


def test_rollup_shuffles_each_purchase_once_for_all_levels(spark, shuffled):
    assert (
        shuffled(compute_calendar_rollup(generate_stored_transactions(spark, "id")))
        < 1.5 * ROW_COUNT
    )


def test_rollup_preaggregates_hot_customer_before_shuffle(spark, shuffled):
    assert (
        shuffled(compute_calendar_rollup(generate_stored_transactions(spark, "1000")))
        < 200
    )


def test_rollup_handles_duplicates_nulls_and_empty_strings(spark, any_route):
    purchases = [
        *[("1", 1.0, "2024", "01", "01")] * 2,
        ("1", 2.0, "2024", "02", "01"),
        ("1", 4.0, "2023", "02", "01"),
        ("1", 8.0, "2024", None, "01"),
        *[("2", 16.0, None, None, None)] * 2,
        *[(None, 2000.0, "2024", "01", "01")] * 3,
        ("", 32.0, "2024", "01", ""),
    ]
    records = [
        ("t", customer_id, None, amount, None, amount > 1000, *date_parts)
        for customer_id, amount, *date_parts in purchases
    ]
    assert_rows_equal(
        compute_calendar_rollup(create_df(spark, schemas.TRANSACTIONS_SCHEMA, records)),
        [
            ("day", "2024", "01", "01", 5, 6002.0, 3, 6000.0, 1),
            ("day", "2024", "01", "", 1, 32.0, 0, 0.0, 0),
            ("day", "2024", "02", "01", 1, 2.0, 0, 0.0, 1),
            ("day", "2023", "02", "01", 1, 4.0, 0, 0.0, 1),
            ("day", "2024", None, "01", 1, 8.0, 0, 0.0, 1),
            ("month", "2024", "01", None, 6, 6034.0, 3, 6000.0, 1),
            ("month", "2024", "02", None, 1, 2.0, 0, 0.0, 1),
            ("month", "2023", "02", None, 1, 4.0, 0, 0.0, 1),
            ("month", "2024", None, None, 1, 8.0, 0, 0.0, 1),
            ("year", "2024", None, None, 8, 6044.0, 3, 6000.0, 1),
            ("year", "2023", None, None, 1, 4.0, 0, 0.0, 1),
            *[
                (level, None, None, None, 2, 32.0, 0, 0.0, 1)
                for level in ("day", "month", "year")
            ],
            ("all", None, None, None, 11, 6080.0, 3, 6000.0, 2),
        ],
    )


def test_dedup_rule_comparison_shuffles_no_more_bytes_than_raw_lines(spark, shuffled):
    lines_df = generate_transaction_lines(spark, "id")
    assert shuffled(compare_dedup_rules(lines_df), "dataSize") <= shuffled(
        lines_df.select("line").repartition("line"), "dataSize"
    )


def test_dedup_rule_comparison_preaggregates_hot_key_before_shuffle(spark, shuffled):
    assert shuffled(compare_dedup_rules(generate_transaction_lines(spark, "''"))) < 10


def test_dedup_rule_comparison_handles_duplicate_and_malformed_lines(spark, any_route):
    malformed = [None, None, None, "", "a,9,2026-01-01,9"]
    consistent = [
        *["same,1,2025-01-01,5,A"] * 3,
        "same,1,2025-01-01,5,A,extra",
        "alone,1,2025-01-01,5,A",
    ]
    conflicting = [
        "a,1,2025-01-01,5,B,extra",
        "a,1,2025-01-02,1e1,",
        *[",1,2025-01-01,NaN,B", ",,2025-01-02,7,A"] * 2,
    ]
    assert_rows_equal(
        compare_dedup_rules(
            create_lines_df(
                spark, *[(1, line) for line in malformed + consistent + conflicting]
            )
        ),
        [
            ("a", "2025-01-01", "B", 5.0, "2025-01-02", "", 10.0),
            ("", "2025-01-01", "B", None, "2025-01-02", "A", 7.0),
        ],
    )
