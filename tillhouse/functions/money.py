"""Parsing, validation and aggregation of monetary amounts.

Amounts are summed in cents stored as doubles. Integers add exactly up to 2**53, so totals do not depend
on row order or partitioning, and reversing an amount leaves no floating-point error. This costs no more
than a plain sum and cannot overflow. Fractional cents are preserved until the final rounding.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.text import as_column

# Inclusive bounds for a valid amount, and the threshold above which a transaction is large.
MIN_AMOUNT = 0
MAX_AMOUNT = 1_000_000
LARGE_AMOUNT_THRESHOLD = 1000

_DECIMAL_PATTERN = r"^ *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"

# Values such as 1.005 fall just below the half cent in floating point; this tolerance makes them round up.
_HALF_CENT_TOLERANCE = 1e-7


def is_number(text: Column | str) -> Column:
    """Check for a decimal with optional sign, exponent and surrounding spaces. Rejects ``NaN``, ``inf``, ``12.5d``."""
    return as_column(text).rlike(_DECIMAL_PATTERN)


def parse_amount(text: Column | str) -> Column:
    """Parse a decimal string as a double, or return null if it is invalid."""
    return F.when(is_number(text), as_column(text).try_cast("double"))


def in_range(amount: Column | str) -> Column:
    return as_column(amount).between(MIN_AMOUNT, MAX_AMOUNT)


def is_large(amount: Column | str) -> Column:
    return as_column(amount) > LARGE_AMOUNT_THRESHOLD


def log_bucket(amount: Column | str, buckets_per_log_unit: int) -> Column:
    """Return a log-scale bucket, with ``buckets_per_log_unit`` buckets per factor of e. The bucket count is bounded."""
    return F.floor(F.asinh(as_column(amount)) * buckets_per_log_unit)


def cents(amount: Column | str = "amount") -> Column:
    """Convert an amount to cents. The result is a whole number if and only if there are no fractional cents."""
    amount = as_column(amount)
    rounded_cents = F.rint(amount * 100)
    return F.when(rounded_cents / 100 == amount, rounded_cents).otherwise(amount * 100)


def round_cents(amount_cents: Column | str) -> Column:
    """Round to whole cents, with ties rounded away from zero."""
    return F.signum(amount_cents) * F.floor(
        F.abs(amount_cents) + (0.5 + _HALF_CENT_TOLERANCE)
    )


def cents_to_amount(amount_cents: Column | str) -> Column:
    """Convert cents to an amount rounded to two decimal places."""
    return round_cents(amount_cents) / 100


def total(amount: Column | str = "amount") -> Column:
    """Sum the amounts and round once to two decimal places. The aggregate is null if there are no amounts."""
    return cents_to_amount(F.sum(cents(amount)))
