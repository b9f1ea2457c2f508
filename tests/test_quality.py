"""Data quality tests on small, deliberately malformed synthetic inputs with hand-computed expected results."""

import re
from datetime import date, timedelta

from tests.samples import CLEAN_PROFILES, PROFILE_LINES
from tests.support import (
    TRANSACTION_HEADER,
    assert_rows_equal,
    create_df,
    rows,
    stored_transactions,
)
from tillhouse import schemas
from tillhouse.feeds import PROFILE
from tillhouse.operators.sizing import TASK_ROWS_SETTING
from tillhouse.quality import accounting, corrections, duplicates, formats, monitors
from tillhouse.quality.stored import profile_columns
from tillhouse.session import settings


def create_lines_df(spark, *lines):
    return create_df(
        spark,
        schemas.LINES_SCHEMA,
        [(1, line_no, None, line) for line_no, line in enumerate(lines, start=1)],
    )


def test_quarantine_and_clean_table_account_for_every_line_after_rerun(spark, target):
    lines_df = create_lines_df(spark, *PROFILE_LINES, "14,Cut")
    for _ in range(2):
        quarantined = rows(
            accounting.publish_quarantine(lines_df, PROFILE, target),
            "reason",
            "customer_id",
        )
    superseded = [("superseded", customer_id) for customer_id in ("1", "13", "2", "7")]
    assert quarantined == [
        ("bad_date", "11"),
        ("bad_date", "5"),
        ("null_email", "2"),
        ("short", "14"),
        *superseded,
    ]
    assert len(quarantined) + len(CLEAN_PROFILES) == lines_df.count() - 1


def test_long_quoted_field_is_parsed_without_truncation(spark):
    long_field = 'say ""hello"", ' * 20_000
    parsed_df = formats.parse_quoted_profiles(
        create_lines_df(
            spark,
            "header",
            f'1,"{long_field}",Lee,,2024-01-01',
            f'1,"{long_field},Lee,,x',
        )
    )
    assert rows(parsed_df, "status", "first_name") == [
        ("malformed", None),
        ("repaired", long_field.replace('""', '"')),
    ]


def test_double_charge_references_immediately_preceding_transaction(spark):
    times = ["09:59:55", "10:00:05", "10:00:05", "10:00:16"]
    purchases_df = stored_transactions(
        spark, [("1", f"2024-01-01 {time}", 5.0, None) for time in times]
    )
    result_df = duplicates.find_double_charges(purchases_df, within_seconds=10)
    assert rows(result_df) == [("t1", "t0", "1", 5.0, 10), ("t2", "t1", "1", 5.0, 0)]


def test_repairs_only_unambiguous_quarantined_lines_retained_by_dedup(spark):
    lines_df = create_lines_df(
        spark,
        TRANSACTION_HEADER,
        'quoted,1,2025-01-02 10:00:00,"79.00",Toys',
        "both,1,2025/1/2,$1500,Toys!",
        "unknown,1,2025-01-02 10:00:00,N/A,Toys",
        "negative,1,2025-01-02 10:00:00,$-5,Toys",
        "loaded,1,2025-1-2,5,Toys",
        "loaded,1,2025-1-2,$6,Books",
    )
    assert rows(corrections.repair_quarantined_lines(lines_df)) == [
        (
            "both",
            "1",
            "2025-01-02 00:00:00",
            1500.0,
            "Toys",
            True,
            "2025",
            "01",
            "02",
            "transaction_date,amount",
        ),
        (
            "quoted",
            "1",
            "2025-01-02 10:00:00",
            79.0,
            "Toys",
            False,
            "2025",
            "01",
            "02",
            "amount",
        ),
    ]


def test_batch_preview_reports_corrections_and_restated_daily_totals(spark):
    stored_df = stored_transactions(
        spark, [("1", f"2024-01-0{day}", 10.0, "Toys") for day in (1, 2, 3)]
    )
    corrected = "t0,1,2024-01-02,7,Toys"
    resent = "t2,1,2024-01-03,10,Toys"
    late = "a,2,2024-01-02,1,Toys"
    new = "b,2,2025-01-01,1,Toys"
    lines_df = create_lines_df(spark, TRANSACTION_HEADER, corrected, resent, late, new)
    assert rows(
        corrections.find_corrections(lines_df, stored_df),
        "transaction_id",
        "changed_fields",
        "new_amount",
    ) == [("t0", "transaction_date,amount", 7.0)]
    assert rows(corrections.compute_restated_totals(lines_df, stored_df)) == [
        (date(2024, 1, 1), 1, 0, 10.0, 0.0),
        (date(2024, 1, 2), 1, 3, 10.0, 18.0),
    ]


def test_volume_anomalies_use_same_weekday_baseline(spark):
    days = [date(2025, 1, 6) + timedelta(offset) for offset in range(35)]
    volumes = {day: 1000 if day.weekday() == 5 else 100 for day in days}
    volumes |= {days[1]: 0, days[28]: 0, days[29]: 301, days[30]: 300, days[33]: 100}
    daily_counts = [("profile", day, line_count) for day, line_count in volumes.items()]
    calendar_df = create_df(
        spark, "feed string, landing_date date, data_lines bigint", daily_counts
    )
    assert rows(
        monitors.detect_volume_anomalies(calendar_df),
        "landing_date",
        "usual_lines",
        "alert",
    ) == [
        (days[1], None, "silent"),
        (days[28], 100.0, "silent"),
        (days[29], 100.0, "high"),
        (days[33], 1000.0, "low"),
    ]


def test_long_outage_keeps_alerting(spark):
    daily_counts = [
        ("profile", date(2025, 1, 6) + timedelta(offset), 100 if offset < 21 else 0)
        for offset in range(121)
    ]
    alerts_df = monitors.detect_volume_anomalies(
        create_df(
            spark, "feed string, landing_date date, data_lines bigint", daily_counts
        )
    )
    assert rows(alerts_df, "alert") == [("silent",)] * 100


def test_small_file_needs_higher_reject_rate_to_be_flagged(spark):
    file_counts = [
        (1, 1, 1),
        (2, 50, 50),
        *[(file_id, 2, 98) for file_id in range(3, 40)],
    ]
    reconciliation_df = create_df(
        spark, "file_id bigint, rejected_lines bigint, loaded_lines bigint", file_counts
    )
    assert_rows_equal(
        monitors.find_suspect_files(reconciliation_df).select(
            "file_id", "lines", "rejected_lines"
        ),
        [(2, 100, 50)],
    )


def test_profiling_task_count_scales_with_table_size(spark, capsys):
    for num_tasks in (
        spark.sparkContext.defaultParallelism + extra_tasks for extra_tasks in (1, 9)
    ):
        records = [
            (f"{i:04}", ["é", "", None, "é"][i % 4], None) for i in range(4 * num_tasks)
        ]
        with settings(
            spark,
            {
                TASK_ROWS_SETTING: "4",
                "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
            },
        ):
            result_df = profile_columns(
                {"t": create_df(spark, "id string, mark string, void string", records)}
            )
            expected = [
                (
                    "t",
                    "id",
                    4 * num_tasks,
                    0,
                    0,
                    4 * num_tasks,
                    "0000",
                    records[-1][0],
                    4,
                    "0000",
                    1,
                ),
                (
                    "t",
                    "mark",
                    4 * num_tasks,
                    num_tasks,
                    num_tasks,
                    2,
                    "",
                    "é",
                    1,
                    "é",
                    2 * num_tasks,
                ),
                (
                    "t",
                    "void",
                    4 * num_tasks,
                    4 * num_tasks,
                    0,
                    0,
                    None,
                    None,
                    None,
                    None,
                    0,
                ),
            ]
            assert_rows_equal(result_df, expected)
        result_df.explain()
        assert re.search(
            rf"hashpartitioning\(position#\d+, value#\d+, {num_tasks}\)",
            capsys.readouterr().out,
        )
