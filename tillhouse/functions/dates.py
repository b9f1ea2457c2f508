"""Date and timestamp parsing.

All parsers return null for invalid dates or times, and interpret times as UTC regardless of the
session time zone. A regex validates the format, then Spark's cast validates the calendar values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.text import as_column

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

_YEAR_PATTERN = r"(?!0000)\d{4}"
_DATE_PATTERN = rf"{_YEAR_PATTERN}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"


def _parse_utc_timestamp(text: Column) -> Column:
    # A zone suffix makes the cast several times slower, so omit it in UTC sessions. Spark constant-folds this check.
    utc_text = F.when(F.current_timezone().isin("UTC", "Etc/UTC"), text).otherwise(
        F.concat(text, F.lit("Z"))
    )
    return utc_text.try_cast("timestamp")


def parse_strict_date(text: Column | str) -> Column:
    """Parse a date that exactly matches ``yyyy-MM-dd``."""
    text = as_column(text)
    return F.when(text.rlike(rf"^{_DATE_PATTERN}\z"), text.try_cast("date"))


def leading_date(text: Column | str) -> Column:
    """Parse a leading ``yyyy-MM-dd`` date, ignoring any trailing text."""
    text = as_column(text)
    return F.when(
        text.rlike(f"^{_DATE_PATTERN}"),
        F.substring(text, 1, len("yyyy-MM-dd")).try_cast("date"),
    )


def exact_timestamp(text: Column | str) -> Column:
    """Parse a timestamp that exactly matches ``yyyy-MM-dd HH:mm:ss``."""
    text = as_column(text)
    return F.when(
        text.rlike(rf"^{_DATE_PATTERN} {_TIME_PATTERN}\z"), _parse_utc_timestamp(text)
    )


def parse_unpadded_timestamp(text: Column | str) -> Column:
    """Like :func:`exact_timestamp`, but all parts except the year may have a single digit."""
    text = as_column(text)
    return F.when(
        text.rlike(rf"^{_YEAR_PATTERN}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?\z"),
        _parse_utc_timestamp(text),
    )


def repaired_timestamp(text: Column | str) -> Column:
    """Parse a timestamp in any known source format, defaulting to midnight if the time is missing.

    The date is either year-first, with ``-`` or ``/`` and optional zero padding, or ``dd-MM-yyyy``.
    The time follows a space or a ``T``. Leading and trailing spaces are ignored.
    """
    text = F.trim(text)
    date_patterns = rf"{_YEAR_PATTERN}-\d\d?-\d\d?|{_YEAR_PATTERN}/\d\d?/\d\d?|\d\d-\d\d-{_YEAR_PATTERN}"
    normalized = F.regexp_replace(
        F.translate(text, "/T", "- "), r"^(\d\d)-(\d\d)-(\d{4})", "$3-$2-$1"
    )
    time_suffix = F.when(text.contains(":"), "").otherwise(" 00:00:00")
    return F.when(
        text.rlike(rf"^(?:{date_patterns})(?:[ T]{_TIME_PATTERN})?\z"),
        _parse_utc_timestamp(F.concat(normalized, time_suffix)),
    )


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    since_epoch = F.make_dt_interval(secs=F.unix_seconds(timestamp))
    return (F.lit("1970-01-01").cast("timestamp_ntz") + since_epoch).cast("string")


def month_index(date: Column | str) -> Column:
    """Return the number of months since year 0, so that consecutive months differ by one."""
    return F.year(date) * 12 + F.month(date) - 1


def month_start(index: Column | str) -> Column:
    """Return the first day of the month with the given :func:`month_index`."""
    index = as_column(index)
    return F.make_date(F.floor(index / 12).cast("int"), index % 12 + 1, F.lit(1))
