"""Test the column functions for text, dates and monetary amounts."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, rows
from tillhouse.functions import dates, money, text
from tillhouse.session import settings


def assert_maps(spark, column_func, expected, input_type="string"):
    input_df = create_df(spark, f"value {input_type}", [(value,) for value in expected])
    assert (
        dict(rows(input_df.select("value", column_func("value").alias("result"))))
        == expected
    )


def test_clean_category_trims_before_removing_invalid_characters(spark):
    expected = {
        " Books -": "Books ",
        "A & B": "A  B",
        "Café": "Caf",
        "\t\u00a0Pet\u00a0Food\u3000": "Pet\u00a0Food",
        "\u200b Home": " Home",
        "!!": "",
    }
    assert_maps(spark, text.clean_category, expected)


def test_has_min_parts_counts_empty_parts(spark):
    expected = {
        "": False,
        "a-b": False,
        "--": True,
        "a-b-c": True,
        "a-b-c-d": True,
        "é-本-": True,
    }
    assert_maps(spark, lambda value: text.has_min_parts(value, "-", 3), expected)


def test_parse_amount_accepts_only_decimal_notation(spark):
    valid = {" 12.5 ": 12.5, "1e3": 1000.0, "+.5": 0.5, "5.": 5.0, "-1E-2": -0.01}
    invalid = dict.fromkeys(
        [
            "",
            ".",
            "1e",
            "NaN",
            "inf",
            "12.5d",
            "1_000",
            "0x10",
            "\t5",
            "5\n",
            "١٢",
            None,
        ]
    )
    assert_maps(spark, money.parse_amount, valid | invalid)


def test_amount_range_is_inclusive_and_large_threshold_is_exclusive(spark):
    assert_maps(
        spark,
        money.in_range,
        {-0.01: False, 0.0: True, 1e6: True, 1000000.01: False},
        "double",
    )
    assert_maps(spark, money.is_large, {1000.0: False, 1000.01: True}, "double")


def test_half_cents_round_away_from_zero(spark):
    expected = {0.125: 0.13, 2.675: 2.68, 1.005: 1.01, -1.005: -1.01, 1.0049: 1.0}
    assert_maps(
        spark,
        lambda value: money.cents_to_amount(money.cents(value)),
        expected,
        "double",
    )


def test_summing_cents_avoids_floating_point_error(spark):
    amounts = [0.1] * 1000 + [999999.99, 0.07] + [-0.1] * 1000 + [-999999.99]
    amounts_df = create_df(
        spark, "amount double", [(amount,) for amount in amounts]
    ).repartition(7)
    assert rows(amounts_df.agg(F.sum(money.cents()))) == [(7.0,)]


def test_leading_date_requires_valid_zero_padded_date(spark):
    valid = {
        "2024-02-29": date(2024, 2, 29),
        "2024-03-01x": date(2024, 3, 1),
        "0001-01-01 99": date(1, 1, 1),
    }
    invalid = dict.fromkeys(
        [
            "2023-02-29",
            "0000-01-01",
            "2024-3-01",
            "2024-03-1 ",
            " 2024-03-01",
            "2024",
            "",
            None,
        ]
    )
    assert_maps(spark, dates.leading_date, valid | invalid)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_timestamps_are_utc_regardless_of_session_time_zone(spark, zone):
    dst_gap_time = "2024-03-10 02:30:00"
    invalid = dict.fromkeys(
        [
            "2024-03-10 24:00:00",
            "2024-03-10 02:30:60",
            "2024-03-10T02:30:00",
            "2024-03-10",
        ]
    )
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert_maps(
            spark,
            dates.exact_timestamp,
            {dst_gap_time: datetime(2024, 3, 10, 2, 30)} | invalid,
        )
        input_df = create_df(
            spark, "text string", [(dst_gap_time,), ("0001-01-01 00:00:01",)]
        )
        timestamp = dates.exact_timestamp("text")
        assert rows(
            input_df.select(
                dates.format_utc_timestamp(timestamp), dates.to_utc_date(timestamp)
            )
        ) == [
            ("0001-01-01 00:00:01", date(1, 1, 1)),
            (dst_gap_time, date(2024, 3, 10)),
        ]


def test_repaired_timestamp_parses_only_supported_formats(spark):
    valid = {
        " 2024/3/1 ": datetime(2024, 3, 1),
        "01-03-2024T10:00:59": datetime(2024, 3, 1, 10, 0, 59),
        "2024-3-01 23:59:00": datetime(2024, 3, 1, 23, 59),
    }
    invalid = dict.fromkeys(
        [
            "2024/3-1",
            "1-3-2024",
            "30-02-2024",
            "01-03-0000",
            "2024-03-01 1:00:00",
            "2024-03-01-7",
        ]
    )
    assert_maps(spark, dates.repaired_timestamp, valid | invalid)
