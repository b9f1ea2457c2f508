"""End-to-end CLI tests, from input files to printed reports."""

import json
import re
from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.samples import CUSTOMER_TOTALS, PROFILE_LINES, SPENDING, TRANSACTION_LINES
from tests.support import create_arrow_table, assert_rows_equal, rows, write_text_file
from tillhouse import catalog, schemas
from tillhouse.cli import main
from tillhouse.commands import COMMANDS
from tillhouse.sources.tables import read_table


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_has_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert f"tillhouse {command}" in capsys.readouterr().out


def test_list_prints_every_query_name(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        catalog.queries()
    )


def test_every_query_is_documented():
    docs = (Path(__file__).parents[1] / "QUERIES.md").read_text(encoding="utf-8")
    assert re.findall(r"^\| `(\w+)` \|", docs, re.MULTILINE) == list(catalog.queries())


def test_daily_pipeline_from_source_files_to_reports_and_exports(
    spark, tmp_path, target, capsys
):
    write_text_file(tmp_path / "source/profile/a.csv", *PROFILE_LINES)
    write_text_file(tmp_path / "source/transaction/a.csv", *TRANSACTION_LINES)
    profiles_path = f"{target}/silver/profiles"
    transactions_path = f"{target}/silver/transactions"
    daily_args = ["daily", str(tmp_path / "source"), target, "2025-07-01"]
    main([*daily_args, "--stop-after", "raw"])
    assert not Path(profiles_path).exists()
    main([*daily_args, "--strict"])
    assert_rows_equal(read_table(spark, f"{target}/gold/customer_spending"), SPENDING)

    sql_path = write_text_file(
        tmp_path / "large.sql",
        "SELECT transaction_id FROM {sales} WHERE is_large_transaction",
    )
    main(["sql", sql_path, f"{target}/large", f"sales={transactions_path}"])
    assert rows(read_table(spark, f"{target}/large")) == [("t2",), ("t4",)]

    for _ in range(2):
        main(
            [
                "export",
                "summaries",
                profiles_path,
                transactions_path,
                f"{target}/export",
            ]
        )
    main(["folders", f"{target}/large"])
    assert pq.read_table(urlparse(capsys.readouterr().out.strip()).path).num_rows == 2
    export_dir = Path(target, "export")
    documents = [
        json.loads(line)
        for part in export_dir.glob("*.json")
        for line in part.read_text().splitlines()
    ]
    assert sorted(
        (doc["customer_id"], doc["total_spending"]) for doc in documents
    ) == sorted((row[0], row[-1]) for row in SPENDING)


def test_individual_jobs_can_be_chained(spark, deliver, target, capsys):
    profile_file = deliver(*PROFILE_LINES)
    transaction_file = deliver(*TRANSACTION_LINES)
    steps = [
        (["land", profile_file], "raw", 1),
        (["load-profiles", profile_file], "profiles", 10),
        (["append-profiles", profile_file], "profiles", 20),
        (["compact-profiles"], "profiles", 10),
        (["upsert-profiles", profile_file], "profiles", 10),
        (["profile-history", profile_file], "history", 9),
        (["quarantine", "profile", profile_file], "left_out", 7),
        (["load-all-transactions", transaction_file], "transactions", 10),
        (["load-latest-transactions", transaction_file], "transactions", 4),
        (["load-by-header", "transaction", transaction_file], "transactions", 9),
        (
            ["load-transactions", "--decide-by", "transaction_date", transaction_file],
            "transactions",
            8,
        ),
        (["store-by-month", f"{target}/transactions"], "monthly", 8),
        (["refresh-months", transaction_file], "monthly", 9),
        (["upsert-transactions", transaction_file], "transactions", 9),
        (
            ["update-customer-totals", transaction_file, f"{target}/transactions"],
            "customer_totals",
            6,
        ),
        (["compact"], "transactions", 9),
        (["totals", f"{target}/transactions", "month"], "month_totals", 3),
        (["spending", f"{target}/profiles", f"{target}/transactions"], "spending", 10),
    ]
    for args, table, expected_count in steps:
        main([*args, f"{target}/{table}"])
        assert read_table(spark, f"{target}/{table}").count() == expected_count, args[0]
    assert_rows_equal(read_table(spark, f"{target}/spending"), SPENDING)
    main(["show", f"{target}/spending"])
    assert "Lee-Kay" in capsys.readouterr().out


def test_query_prints_result_or_writes_to_target(
    spark, awkward_snapshot, target, capsys
):
    main(["query", "gold_totals_reconciliation", awkward_snapshot])
    assert "many_profiles" in capsys.readouterr().out
    main(["query", "gold_total_by_category", awkward_snapshot, "--target", target])
    assert rows(read_table(spark, target)) == rows(
        catalog.queries()["gold_total_by_category"](spark, awkward_snapshot)
    )
    with pytest.raises(SystemExit, match="no query"):
        main(["query", "unheard_of", awkward_snapshot])


def test_stream_ingests_raw_lines_from_parquet(spark, tmp_path, target):
    (tmp_path / "inbox").mkdir()
    lines = [
        (1, line_no, datetime(2025, 1, 1), line)
        for line_no, line in enumerate(PROFILE_LINES, start=1)
    ]
    pq.write_table(
        create_arrow_table(schemas.LINES_SCHEMA, lines), tmp_path / "inbox/1.parquet"
    )
    main(["stream", "profiles", str(tmp_path / "inbox"), target, "--parquet"])
    assert_rows_equal(read_table(spark, target), [row[:-1] for row in SPENDING])


def test_streams_ingest_text_files(spark, tmp_path, target):
    write_text_file(tmp_path / "inbox/transaction/a.csv", *TRANSACTION_LINES)
    main(["stream", "raw", str(tmp_path / "inbox"), f"{target}/raw"])
    assert_rows_equal(
        read_table(spark, f"{target}/raw").select(
            "object_name", "feed", "line_no", "line"
        ),
        [
            ("transaction/a.csv", "transaction", *line)
            for line in enumerate(TRANSACTION_LINES[1:], start=2)
        ],
    )
    main(
        [
            "stream",
            "customer-totals",
            str(tmp_path / "inbox/transaction"),
            f"{target}/totals",
        ]
    )
    assert_rows_equal(
        read_table(spark, f"{target}/totals").select("customer_id", "total_amount"),
        CUSTOMER_TOTALS.items(),
    )
