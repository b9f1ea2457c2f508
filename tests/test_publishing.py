"""Tests for file mirroring, catalog publishing, the star schema and report history, using synthetic data."""

from datetime import date, datetime

from tests.support import (
    assert_rows_equal,
    read_files_recursively,
    create_df,
    rows,
    stored_transactions,
    write_text_file,
)
from tillhouse import schemas
from tillhouse.plans.backfill import publish_spending_history, get_report_as_of
from tillhouse.plans.mart import publish_star_schema, publish_warehouse
from tillhouse.plans.mirror import mirror_files
from tillhouse.sources.tables import read_table


def create_input_views(spark, emails, purchases):
    profiles = [
        (customer_id, "A", "B", email, "2024-01-01", "2024", "01", "01")
        for customer_id, email in emails
    ]
    create_df(spark, schemas.PROFILES_SCHEMA, profiles).createOrReplaceTempView(
        "given_profiles"
    )
    stored_transactions(spark, purchases).createOrReplaceTempView("given_transactions")
    return "given_profiles", "given_transactions"


def test_mirror_copies_missing_files_and_preserves_existing_files(spark, tmp_path):
    source_dir = tmp_path / "zone"
    mirror_dir = tmp_path / "mirror"
    for name in ("_hidden/.a b.gz", "intact", "damaged"):
        write_text_file(source_dir / name, "x" * 3_000_000)
    (source_dir / "empty").touch()
    write_text_file(mirror_dir / "intact", "x" * 3_000_000)
    write_text_file(mirror_dir / "damaged", "y")
    for status in ("copied", "verified"):
        statuses = dict(
            rows(
                mirror_files(spark, str(source_dir), str(mirror_dir)),
                "object_name",
                "status",
            )
        )
        assert statuses == {
            "_hidden/.a b.gz": status,
            "empty": status,
            "intact": "verified",
            "damaged": "differs",
        }
    copies = {
        mirror_dir / path.relative_to(source_dir): content
        for path, content in read_files_recursively(source_dir).items()
    }
    assert read_files_recursively(mirror_dir) == copies | {
        mirror_dir / "damaged": b"y\n"
    }
    assert set(tmp_path.iterdir()) == {source_dir, mirror_dir}


def test_publish_warehouse_replaces_existing_tables_and_views(spark):
    spark.sql("CREATE DATABASE shop")
    spark.range(3).write.saveAsTable("shop.customer_totals")
    spark.sql("CREATE VIEW shop.profiles AS SELECT 1 AS one")
    for amount in (1.0, 2.5):
        summary_df = publish_warehouse(
            spark,
            *create_input_views(spark, [("1", None)], [("1", None, amount, "Toys")]),
            "shop",
        )
    assert rows(spark.sql("SELECT * FROM shop.customer_totals")) == [("1", 2.5)]
    assert_rows_equal(
        summary_df.filter("column_name = 'total_spending'").drop("column_name"),
        [("customer_spending", "double", 1, 0, 2.5)],
    )


def test_surrogate_keys_are_stable_across_runs(spark, target):
    initial_purchases = [
        ("m", "2024-05-01 10:00:00", 1.0, "Toys"),
        ("", "2024-02-30", 2.0, None),
        (None, None, 3.0, ""),
    ]
    result_df = publish_star_schema(
        spark,
        *create_input_views(
            spark, [("m", "a"), ("m", "b"), ("idle", "c"), ("", "d")], initial_purchases
        ),
        target,
    )
    assert rows(result_df) == [
        ("t0", 2, 1, 1, "m", True, "b", "Toys", date(2024, 5, 1), 1.0),
        ("t1", 0, 0, 0, None, False, None, None, None, 2.0),
        ("t2", 0, 0, 0, None, False, None, None, None, 3.0),
    ]
    result_df = publish_star_schema(
        spark,
        *create_input_views(
            spark,
            [("m", "new")],
            [("a", "2024-04-01", 4.0, "Art"), initial_purchases[0]],
        ),
        target,
    )
    assert rows(result_df, "customer_key", "category_key", "date_key", "email") == [
        (2, 1, 1, "new"),
        (3, 2, 2, None),
    ]
    customers_df = read_table(spark, f"{target}/dim_customer")
    assert rows(customers_df, "customer_key", "customer_id") == [
        (0, None),
        (1, "idle"),
        (2, "m"),
        (3, "a"),
    ]


def test_as_of_report_uses_records_effective_on_that_date(spark, target):
    def create_lines_df(*lines):
        return create_df(
            spark,
            schemas.LINES_SCHEMA,
            [
                (i, 2, datetime(2025, 1, day), line)
                for i, (day, line) in enumerate(lines)
            ],
        )

    profiles_df = create_lines_df(
        (1, "1,A,L,a,2024-01-01"),
        (5, "1,A,L,null,2024-02-01"),
        (6, "1,A,L,a,2024-03-01"),
    )
    sales_df = create_lines_df(
        (2, "t,1,1-2-3,5,A"), (3, "t,1,1-2-3,5,B"), (4, "t,2,1-2-3,5,C")
    )
    history_df = publish_spending_history(profiles_df, sales_df, target)
    reports = [
        rows(get_report_as_of(history_df, date(2025, 1, day)), "total_spending")
        for day in range(1, 7)
    ]
    assert (
        reports == [[(None,)], [(5.0,)], [(5.0,)], [(None,)], [], [(None,)]]
        and history_df.count() == 4
    )
