"""Expressions for delimited lines, categories, names and emails."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters that have the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Characters not allowed in a cleaned category: anything but ASCII letters, digits and whitespace.
INVALID_CATEGORY_CHARS_PATTERN = r"[^a-zA-Z0-9\p{IsWhite_Space}]"


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_non_empty(text: Column | str) -> Column:
    """Check that the text is neither null nor empty. Never returns null."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def count_parts(text: Column | str, separator: str) -> Column:
    """Count the parts delimited by a single-byte ``separator`` without splitting the text."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(separator))) + 1


def has_min_parts(text: Column | str, separator: str, min_parts: int) -> Column:
    """Check whether splitting on ``separator`` yields at least ``min_parts`` parts. Requires ``min_parts >= 2``."""
    return F.substring_index(text, separator, min_parts - 1) != as_column(text)


def clean_category(raw: Column | str) -> Column:
    """Trim whitespace, then remove invalid characters: ``' Books -'`` becomes ``'Books '``."""
    return F.regexp_replace(
        F.btrim(raw, F.lit(WHITESPACE)), INVALID_CATEGORY_CHARS_PATTERN, ""
    )


def folded(text: Column | str) -> Column:
    """Trim spaces and lowercase the text, to normalize names and emails for comparison."""
    return F.lower(F.trim(text))


def parse_header_names(line: Column | str) -> Column:
    """Parse a header line into trimmed, lowercase column names, dropping any byte order mark."""
    return F.transform(F.split(F.regexp_replace(line, "^\ufeff", ""), ","), folded)


def normalize_email(email: Column | str) -> Column:
    """Trim and lowercase an email, or return null if it has no ``@``."""
    return F.when(as_column(email).contains("@"), folded(email))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Concatenate the names whose condition is true into a comma-separated string, preserving order."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )
