"""Format checks on landed lines, covering data that positional, comma-split parsing would misread."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.feeds import FEEDS, PROFILE, TRANSACTION
from tillhouse.functions import dates, money
from tillhouse.functions.text import clean_category, parse_header_names
from tillhouse.operators.joins import Lookup
from tillhouse.sources.deliveries import data_lines, get_lineage_columns
from tillhouse.sources.scratch import materialize

# One bit flag per data type, so the types seen in a column can be combined with a bitwise OR.
_BIGINT = 1
_DOUBLE = 2
_DATE = 4
_TIMESTAMP = 8
_STRING = 16

# Matches a quoted or unquoted field. Possessive quantifiers avoid backtracking and recursion on long lines.
_CSV_FIELD_PATTERN = r'(?>"(?:[^"]++|"")*+"|[^,"]*+)'


def _type_bit(value: Column) -> Column:
    starts_with_letter = value >= "A"
    return (
        F.when(value == "", 0)
        .when(starts_with_letter, _STRING)
        .when(
            value.contains(":") & dates.exact_timestamp(value).isNotNull(), _TIMESTAMP
        )
        .when(value.rlike(r"^[+-]?\d{1,18}\z"), _BIGINT)
        .when(money.is_number(value), _DOUBLE)
        .when(dates.parse_strict_date(value).isNotNull(), _DATE)
        .otherwise(_STRING)
    )


def _common_type(type_mask: Column) -> Column:
    return (
        F.when(type_mask == _BIGINT, "bigint")
        .when(type_mask.isin(_DOUBLE, _BIGINT | _DOUBLE), "double")
        .when(type_mask == _DATE, "date")
        .when(type_mask.isin(_TIMESTAMP, _DATE | _TIMESTAMP), "timestamp")
        .otherwise("string")
    )


def infer_field_types(lines_by_feed: Mapping[str, DataFrame]) -> DataFrame:
    """Infer the narrowest type that fits all non-empty values, per file and field."""

    def infer_feed_types(name: str, lines: DataFrame) -> DataFrame:
        feed = FEEDS[name]
        file_key = get_lineage_columns(lines)[0]
        value = F.col("value")
        values = feed.records(lines).select(
            file_key, F.posexplode(F.array(*feed.fields)).alias("position", "value")
        )
        return values.groupBy(
            F.lit(name).alias("feed"),
            file_key,
            (F.col("position") + 1).alias("field_position"),
        ).agg(
            F.count_if(value != "").alias("value_count"),
            _common_type(F.bit_or(_type_bit(value))).alias("detected_type"),
        )

    return reduce(
        DataFrame.unionByName,
        [infer_feed_types(name, lines) for name, lines in lines_by_feed.items()],
    )


def detect_header_drift(
    raw_files: DataFrame, lines_by_feed: Mapping[str, DataFrame]
) -> DataFrame:
    """Compare the header of each file in ``raw_files`` with its feed's expected fields.

    Case, spaces around names and a byte order mark are ignored. The status is ``empty``, ``ok``,
    ``extra_columns``, ``reordered``, ``missing_columns`` or ``no_header``.
    """

    def check_feed_headers(name: str, lines: DataFrame) -> DataFrame:
        fields = FEEDS[name].fields
        expected = F.array(*map(F.lit, fields))
        headers = lines.filter(F.col("line_no") == 1).select(
            "file_id", parse_header_names("line").alias("names")
        )
        actual = F.col("names")
        missing = F.array_except(expected, actual)
        status = (
            F.when(actual.isNull(), "empty")
            .when(actual == expected, "ok")
            .when(F.slice(actual, 1, len(fields)) == expected, "extra_columns")
            .when(F.size(missing) == 0, "reordered")
            .when(F.size(missing) < len(fields), "missing_columns")
            .otherwise("no_header")
        )
        files = raw_files.filter(F.col("feed") == name).join(headers, "file_id", "left")
        missing_names = F.array_join(missing, ",")
        return files.select(
            "file_id",
            "feed",
            status.alias("status"),
            missing_names.alias("missing_names"),
        )

    return reduce(
        DataFrame.unionByName,
        [check_feed_headers(name, lines) for name, lines in lines_by_feed.items()],
    )


def parse_quoted_profiles(lines: DataFrame) -> DataFrame:
    """Parse each profile line using CSV quoting rules.

    The status is ``same`` if a plain comma split gives the same fields, ``repaired`` if it doesn't, and
    ``malformed``, with null fields, if the line has too few fields or invalid quoting.
    """
    num_fields = len(PROFILE.fields)
    line = F.col("line")

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    split_fields = F.slice(F.split(line, ",", num_fields + 1), 1, num_fields)
    csv_fields = F.slice(
        F.regexp_extract_all(
            F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),")
        ),
        1,
        num_fields,
    )
    fields = (
        F.when(PROFILE.is_short(), None)
        .when(~line.contains('"'), split_fields)
        .when(
            line.rlike(
                rf"^{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{{num_fields - 1},}}+\z"
            ),
            F.transform(csv_fields, unquote),
        )
    )
    parsed = F.col("fields")
    status = (
        F.when(parsed.isNull(), "malformed")
        .when(parsed == split_fields, "same")
        .otherwise("repaired")
    )
    values = [
        F.get(parsed, index).alias(name) for index, name in enumerate(PROFILE.fields)
    ]
    return (
        data_lines(lines)
        .withColumn("fields", fields)
        .select(*get_lineage_columns(lines), status.alias("status"), *values)
    )


def repair_dates(lines: DataFrame) -> DataFrame:
    """Parse each transaction date as a timestamp, with status ``standard``, ``repaired`` or ``unreadable``."""
    records = TRANSACTION.records(lines).withColumn(
        "standard", dates.exact_timestamp("transaction_date")
    )
    parsed = records.withColumn(
        "occurred_at",
        F.coalesce("standard", dates.repaired_timestamp("transaction_date")),
    )
    status = (
        F.when(F.col("standard").isNotNull(), "standard")
        .when(F.col("occurred_at").isNotNull(), "repaired")
        .otherwise("unreadable")
    )
    return parsed.select(
        *get_lineage_columns(lines),
        "transaction_date",
        "occurred_at",
        status.alias("status"),
    )


def build_category_cleansing_map(lines: DataFrame) -> DataFrame:
    """Map each raw category to its cleaned value, with its line count and the number of spellings of that value."""
    category_counts = (
        TRANSACTION.records(lines)
        .groupBy(F.col("category").alias("raw_category"))
        .count()
    )
    spellings = materialize(
        category_counts.select(
            "raw_category",
            clean_category("raw_category").alias("category"),
            F.col("count").alias("line_count"),
        )
    )
    return Lookup(
        spellings.groupBy("category").agg(F.count("*").alias("spellings")), ["category"]
    ).attach(spellings)
