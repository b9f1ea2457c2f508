"""Test the streaming jobs one micro-batch at a time, with failures injected at critical points.

All customers and purchases in this file are synthetic.
"""

import os
import re
import time
from collections import Counter
from datetime import date, datetime
from itertools import product
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    PROFILE_HEADER,
    create_arrow_table,
    create_df,
    rows,
    stopped_before_publishing,
    stored_transactions,
)
from tillhouse import schemas
from tillhouse.feeds import PROFILE, TRANSACTION
from tillhouse.session import settings
from tillhouse.sources.folders import read_uploads
from tillhouse.sources.storage import FreshFolder
from tillhouse.sources.tables import Table, read_table
from tillhouse.streaming import alerts, layers, signups, totals
from tillhouse.streaming.replay import replay
from tillhouse.streaming.runtime import (
    AVAILABLE_NOW,
    drain,
    read_stream,
    append_to_side_table,
)

LANDED_AT = datetime(2025, 1, 10)


class FileStreamSource:
    """A streaming source backed by a directory. Each ``put`` call adds one Parquet file."""

    def __init__(self, spark, folder: Path, schema: str = schemas.LINES_SCHEMA):
        folder.mkdir()
        self.folder = folder
        self.schema = schema
        self.files = 0
        self.stream = read_stream(spark, str(folder), schema)

    def put(self, records):
        self.files += 1
        pq.write_table(
            create_arrow_table(self.schema, records),
            self.folder / f"{self.files}.parquet",
        )

    def put_lines(self, *lines, landed_at=LANDED_AT):
        self.put(
            [
                (self.files, line_no, landed_at, line)
                for line_no, line in enumerate(["header", *lines], start=1)
            ]
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "inbox")


def read_side_table_rows(spark, target, name, *columns):
    return rows(Table(spark, target).side_table(name).read(), *columns)


@pytest.mark.parametrize("as_uploads", [False, True], ids=["rows", "files"])
def test_file_with_year_old_mtime_is_read_exactly_once(
    spark, inbox, target, as_uploads
):
    stream_df = read_uploads(spark, str(inbox.folder)) if as_uploads else inbox.stream
    for age_days in (0, 365, 0):
        inbox.put_lines()
        os.utime(
            inbox.folder / f"{inbox.files}.parquet",
            (time.time() - 86_400 * age_days,) * 2,
        )
        drain([append_to_side_table(stream_df, target, "seen", AVAILABLE_NOW)])
        seen = read_side_table_rows(spark, target, "seen")
        assert len(seen) == len(set(seen)) == inbox.files


def test_invalid_latest_record_deletes_row_and_blocks_stale_versions(
    spark, inbox, target
):
    steps = [
        ("1,Ann,Lee,first,2024-01-01", [("first",)]),
        ("1,Ann,Lee,null,2024-03-01", []),
        ("1,Ann,Lee,stale,2024-02-01", []),
        ("1,Ann,Lee,newest,2024-04-01", [("newest",)]),
    ]
    for line, expected_emails in steps:
        inbox.put_lines(line, "1,Ann")
        drain(layers.maintain_clean_table(inbox.stream, PROFILE, target))
        assert rows(read_table(spark, target), "email") == expected_emails
    assert read_side_table_rows(spark, target, "quarantine", "file", "line") == [
        (file, "1,Ann") for file in "0123"
    ]


def test_processing_time_trigger_picks_up_new_lines(spark, inbox, target):
    queries = layers.maintain_clean_table(
        inbox.stream, TRANSACTION, target, {"processingTime": "100 milliseconds"}
    )
    try:
        for category in ("Books", "Toys"):
            inbox.put_lines(f"a,1,2025-01-09,5,{category}")
            for query in queries:
                query.processAllAvailable()
            assert rows(read_table(spark, target), "category") == [(category,)]
    finally:
        for query in queries:
            query.stop()


def test_customer_totals_retract_amounts_exactly_once_across_restart(
    spark, inbox, target
):
    inbox.put_lines(
        "a,moved,2025-01-09,1500,Books",
        "b,stays,2025-01-09,0.1,Books",
        "c,stays,2025-01-09,9,Books",
    )
    drain(totals.maintain_customer_totals(inbox.stream, target))
    inbox.put_lines("a,stays,2025-01-09,0.2,Toys", "c,stays,2025-01-09,-9,Toys")
    with stopped_before_publishing(target):
        drain(totals.maintain_customer_totals(inbox.stream, target))
    inbox.put_lines("a,loser,2025-01-09,3,Games")
    drain(totals.maintain_customer_totals(inbox.stream, target))
    columns = ("customer_id", "transactions", "large_transactions", "total_amount")
    assert rows(read_table(spark, target), *columns) == [("stays", 2, 0, 0.3)]


def test_batch_writes_only_changed_totals_without_reading_tables(spark, inbox, target):
    for lines in (
        [f"t{i},c{i},2025-01-09,5,Books" for i in range(50)],
        ["t0,c1,2025-01-09,7,Books\0"],
    ):
        inbox.put_lines(*lines)
        with patch.object(Table, "read", side_effect=AssertionError):
            drain(totals.maintain_customer_totals(inbox.stream, target))
    assert rows(
        Table(spark, target).changes_since(1), "customer_id", "total_amount"
    ) == [("c0", 0.0), ("c1", 12.0)]


def assert_no_python_operator(query, capsys):
    query.explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and not re.search("Pandas|Arrow|Python", plan)


def test_customer_totals_update_when_records_are_superseded_without_python_operators(
    spark, inbox, target, capsys
):
    hot_key_lines = [f",c{i:03},2025-01-09,1,Books" for i in range(300)]
    steps = [
        (
            ["a,x,2025-01-09,9,Books", "a,y,2025-01-09,8,Cars", *hot_key_lines],
            [("c299", 1, 1.0), ("y", 1, 8.0)],
        ),
        (
            ["a,y,2025-01-09,8,Cars", ",y,2025-01-09,2,Cars", *hot_key_lines],
            [("y", 2, 10.0)],
        ),
        (["a,x,2025-01-09,7,Dolls", "a,x,2025-01-09,bad,Games"], [("y", 1, 2.0)]),
        (
            ["a,x,2025-01-09,5,Toys", ",x,2025-01-09,1,Toys", "a,y,2025-01-09,6,Hats"],
            [("x", 2, 6.0)],
        ),
    ]
    for lines, expected in steps:
        inbox.put_lines(*lines)
        queries = totals.maintain_customer_totals(inbox.stream, target)
        drain(queries)
        assert (
            rows(
                read_table(spark, target), "customer_id", "transactions", "total_amount"
            )
            == expected
        )
    assert_no_python_operator(queries[0], capsys)


def test_daily_totals_count_earliest_on_time_line_regardless_of_arrival_order(
    spark, inbox, target
):
    late_line = "b,1,2025-01-06 23:59:59,2,Books"
    inbox.put_lines(
        "a,1,2025-01-07 00:00:00,1,Books!", late_line, "c,1,2025-02-01 00:00:00,4,Toys"
    )
    drain(totals.maintain_daily_category_totals(inbox.stream, target))
    inbox.put_lines("c,1,2025-01-07 10:00:00,8, Books", landed_at=datetime(2025, 1, 8))
    drain(totals.maintain_daily_category_totals(inbox.stream, target))
    columns = ("business_date", "category", "transactions", "total_amount")
    assert rows(read_table(spark, target), *columns) == [
        (date(2025, 1, 7), "Books", 2, 9.0)
    ]
    assert read_side_table_rows(spark, target, "late", "line") == [(late_line,)]


def test_daily_totals_switch_to_earlier_lines_without_python_operators(
    spark, inbox, target, capsys
):
    for file_id, line_no, category in [(7, 3, "Toys"), (7, 2, "Cars"), (-1, 9, "Art")]:
        lines = [(file_id, line_no, category), (8, line_no, "Later")]
        inbox.put(
            [
                (file, position, LANDED_AT, f"a,1,2025-01-09 08:00:00,5,{name}")
                for file, position, name in lines
            ]
        )
        queries = totals.maintain_daily_category_totals(inbox.stream, target)
        drain(queries)
        assert rows(
            read_table(spark, target), "category", "transactions", "total_amount"
        ) == [(category, 1, 5.0)]
    assert_no_python_operator(queries[0], capsys)


def test_daily_totals_keep_one_state_row_per_transaction_without_duplicates(
    spark, inbox, target
):
    inbox.put_lines(*[f"t{i},1,2025-01-09 08:00:00,5,Books" for i in range(200)])
    queries = totals.maintain_daily_category_totals(inbox.stream, target)
    drain(queries)
    assert rows(read_table(spark, target), "transactions", "total_amount") == [
        (200, 1000.0)
    ]
    assert sorted(
        state.numRowsUpdated for state in queries[0].lastProgress.stateOperators
    ) == [1, 1, 200]


def test_daily_totals_deduplicate_within_and_across_batches(spark, inbox, target):
    # In each batch, an ID appears in zero, one or two of these files. The lowest (file_id, line_no) is kept.
    arrival_patterns = list(product([(), (1,), (2,), (3,), (3, 2), (1, 3)], repeat=3))
    earliest_by_id = {}
    for batch_id in range(3):
        lines = []
        for i, pattern in enumerate(arrival_patterns):
            for file_id in pattern[batch_id]:
                line_no, category, amount = (
                    2 + 1000 * batch_id + i,
                    f"Aisle{(i + file_id) % 5}",
                    10 * i + 3 * batch_id + file_id,
                )
                lines.append(
                    (
                        file_id,
                        line_no,
                        LANDED_AT,
                        f"t{i},1,2025-01-09 08:00:00,{amount},{category}",
                    )
                )
                record = (file_id, line_no, category, amount)
                earliest_by_id[i] = min(earliest_by_id.get(i, record), record)
        inbox.put(lines)
        drain(totals.maintain_daily_category_totals(inbox.stream, target))
        counts, amounts = Counter(), Counter()
        for *_, category, amount in earliest_by_id.values():
            counts[category] += 1
            amounts[category] += amount
        expected = [
            (category, counts[category], amounts[category])
            for category in sorted(counts)
        ]
        assert (
            rows(read_table(spark, target), "category", "transactions", "total_amount")
            == expected
        )


def test_replay_splits_single_partition_input_across_tasks(spark, target):
    source_df = spark.range(200_000, numPartitions=1).select(
        F.sha2(F.col("id").cast("string"), 256).alias("line")
    )

    def start_queries(stream_df):
        return [
            append_to_side_table(
                stream_df.select(F.spark_partition_id().alias("task")),
                target,
                "tasks",
                AVAILABLE_NOW,
            )
        ]

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        replay(start_queries, source_df, deliveries=1)
    rows_per_task = Counter(read_side_table_rows(spark, target, "tasks"))
    assert rows_per_task.total() == 200_000 and max(rows_per_task.values()) < 100_000


def test_backfill_rounds_state_partitions_up_to_multiple_of_core_count(spark):
    num_cores = spark.sparkContext.defaultParallelism
    partition_counts = []

    def record_partition_count(stream_df):
        partition_counts.append(int(spark.conf.get("spark.sql.shuffle.partitions")))
        return []

    input_size_patch = patch.object(
        FreshFolder, "size", return_value=(num_cores + 1) * 16 * 2**20
    )
    with input_size_patch, settings(
        spark, {"spark.sql.shuffle.partitions": str(10 * num_cores)}
    ):
        replay(record_partition_count, spark.range(1), deliveries=1)
    assert partition_counts == [2 * num_cores]


def test_alert_is_emitted_once_when_batch_is_retried(spark, inbox, target):
    profile = ("1", "Ann", "Lee", "ann@x.example", "2024-01-01", "2024", "01", "01")
    email_lookup = alerts.build_email_lookup(
        create_df(spark, schemas.PROFILES_SCHEMA, [profile, profile])
    )
    original_append = Table.append

    def append_then_fail(*args):
        original_append(*args)
        raise OSError("stopped by the test")

    inbox.put_lines("a,1,x,1000,Books", "a,1,x,2000,Books", "a,2,x,3000,Books")
    with patch.object(Table, "append", append_then_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        drain(alerts.alert_on_large_amounts(inbox.stream, email_lookup, target))
    inbox.put_lines("a,2,x,4000,Books", "b,2,x,5000,Books")
    drain(alerts.alert_on_large_amounts(inbox.stream, email_lookup, target))
    assert rows(read_table(spark, target)) == [
        ("a", "1", 2000.0, LANDED_AT, True, "ann@x.example"),
        ("b", "2", 5000.0, LANDED_AT, False, None),
    ]


def test_file_is_ingested_once_despite_restart_and_reupload(spark, tmp_path, target):
    uploads = FileStreamSource(
        spark, tmp_path / "uploads", schemas.SOURCE_OBJECTS_SCHEMA
    )
    listing_df = create_df(spark, "object_name string", [("archived",)])
    uploads.put(
        [
            (name, "profile", LANDED_AT, f"{PROFILE_HEADER}\r\nfirst\r\n\r\n")
            for name in ("new", "archived")
        ]
    )
    with stopped_before_publishing(f"{target}/_receipts"):
        drain(layers.ingest_files(uploads.stream, target, listing_df))
    uploads.put(
        [("new", "profile", datetime(2025, 1, 11), f"{PROFILE_HEADER}\nsecond")]
    )
    drain(layers.ingest_files(uploads.stream, target, listing_df))
    assert rows(read_table(spark, target), "object_name", "line_no", "line") == [
        ("new", 2, "first"),
        ("new", 3, ""),
    ]
    receipts = read_side_table_rows(spark, target, "receipts", "object_name", "status")
    assert receipts == [("archived", "refused"), ("new", "copied"), ("new", "refused")]


def test_out_of_order_purchase_can_complete_spending_burst(spark, tmp_path, target):
    purchases = FileStreamSource(
        spark, tmp_path / "purchases", schemas.TRANSACTIONS_SCHEMA
    )
    for event_times in (["10:00:00", "10:14:59", "11:00:00"], ["09:30:00"]):
        purchases.put(
            rows(
                stored_transactions(
                    spark,
                    [("1", f"2024-05-01 {t}", 400.0, "Toys") for t in event_times],
                )
            )
        )
        drain(alerts.maintain_spending_bursts(purchases.stream, target))
    assert rows(read_table(spark, target)) == [
        ("1", datetime(2024, 5, 1, 9, minute), 3, 1200.0) for minute in (15, 30)
    ]


def test_signups_and_purchases_join_regardless_of_arrival_order(
    spark, inbox, tmp_path, target
):
    profiles = FileStreamSource(spark, tmp_path / "profiles")

    def run_job():
        drain(
            signups.match_first_week(
                profiles.stream, inbox.stream, target, busy_customers=["2"], salts=5
            )
        )

    inbox.put_lines("a,1,2025-01-07 23:59:59,5,Toys", "b,1,2025-01-08 00:00:00,5,Toys")
    profiles.put_lines("2,Bob,Ray,null,2025-01-03", "3,Cy,Doe,,2025-01-03")
    run_job()
    inbox.put_lines(
        "c,2,2025-01-03 00:00:00,5,Toys",
        "c,2,2025-01-04 00:00:00,5,Toys",
        "d,2,2025-01-02 23:59:59,5,",
    )
    profiles.put_lines("1,Ann,Lee,,2025-01-01", "3,Cy,Doe,,2025-01-03")
    with stopped_before_publishing(target):
        run_job()
    run_job()
    assert rows(signups.summarize_first_week(read_table(spark, target))) == [
        ("1", date(2025, 1, 1), 1, datetime(2025, 1, 7, 23, 59, 59)),
        ("2", date(2025, 1, 3), 1, datetime(2025, 1, 3)),
        ("3", date(2025, 1, 3), 0, None),
    ]
