"""Schemas, deduplication order and validation rules for the profile and transaction feeds.

Fields are read by position and split on every comma, with no quoting or trimming. Batch loads,
streaming jobs and audits all share these rules, so they cannot drift apart.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import dates, money
from tillhouse.functions.text import clean_category, has_min_parts
from tillhouse.operators.columns import with_non_null_column, with_column_once
from tillhouse.operators.dedup import descending, keep_first
from tillhouse.operators.skew import build_hot_key_predicate
from tillhouse.sources.deliveries import data_lines, get_lineage_columns

DATE_PARTS = ("year", "month", "day")

# Placeholder that source systems send for a missing email.
MISSING_EMAIL = "null"

# Customer ID that point-of-sale systems use for anonymous sales.
WALK_IN_CUSTOMER = "1000"

# Rejection reason for a line with too few fields.
REASON_SHORT = "short"


@dataclass(frozen=True)
class Feed:
    """The format and load rules of a feed.

    Attributes:
        fields: the declared schema, all strings, in file order. The first field is the key.
        precedence: raw fields that rank the duplicates of a key; the record with the greatest values is kept.
        defect: builds the rejection reason for a complete line; null if the line is valid.
        derived: builds the columns of the cleaned row that are computed from the raw fields.
        unreadable: rejection reasons that indicate malformed input rather than a business rule violation.
            These lines are quarantined.
    """

    name: str
    fields: tuple[str, ...]
    precedence: tuple[str, ...]
    defect: Callable[[], Column]
    derived: Callable[[], dict[str, Column]]
    unreadable: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return self.fields[0]

    def decided_by(self, field: str) -> "Feed":
        """Return a copy of this feed that ranks duplicates by ``field`` first."""
        if field not in self.precedence:
            raise ValueError(
                f"copies of a {self.name} can be decided by one of {self.precedence}, not {field!r}"
            )
        return replace(
            self,
            precedence=(field, *[other for other in self.precedence if other != field]),
        )

    def is_short(self) -> Column:
        """Check whether ``line`` has too few fields. Blank lines count as short."""
        return ~has_min_parts("line", ",", len(self.fields))

    def short_lines(self, lines: DataFrame) -> DataFrame:
        """Return the data lines with too few fields as quarantine rows."""
        quarantine_cols = quarantine_columns(lines, F.lit(REASON_SHORT), F.col("line"))
        return (
            data_lines(lines)
            .filter(self.is_short())
            .withColumns(quarantine_cols)
            .select(*quarantine_cols)
        )

    def parsed(self, lines: DataFrame) -> DataFrame:
        """Parse data lines into a string column per field, plus ``extra`` for the rest. Missing fields are null."""
        names = (*self.fields, "extra")
        split_lines = with_column_once(
            data_lines(lines), "_parts", F.split("line", ",", len(names))
        )
        return split_lines.withColumns(
            {name: F.get("_parts", index) for index, name in enumerate(names)}
        ).drop("_parts")

    def is_complete(self) -> Column:
        """Check whether a :meth:`parsed` line has all fields."""
        return F.col(self.fields[-1]).isNotNull()

    def rejoined(self) -> Column:
        """Reconstruct the exact text of a :meth:`parsed` line, to avoid shuffling both the line and its fields."""
        return F.concat_ws(",", *self.fields, "extra")

    def records(self, lines: DataFrame) -> DataFrame:
        """Return the complete data lines with a string column per field."""
        return self.parsed(lines).filter(self.is_complete()).drop("extra")

    def gathered(self, lines: DataFrame, num_partitions: int) -> DataFrame:
        """Return :meth:`records` partitioned by key, so aggregations and windows by key need no further shuffle.

        Lines are shuffled unparsed because one string is smaller than separate fields. All duplicates of a key
        go to one partition, so call :func:`split_by_hot_keys` first.
        """
        pruned = lines.filter(~self.is_short()).withColumn(
            "line", F.substring_index("line", ",", len(self.fields))
        )
        shuffled = pruned.repartition(num_partitions, _extract_line_key())
        # Spark only reuses the partitioning if the key is the same expression that was used to repartition.
        return self.records(shuffled).withColumn(self.key, _extract_line_key())

    def ranking(self, lines: DataFrame) -> list[Column | str]:
        """Return the sort order for deduplication. Ties are broken by the earliest file and line."""
        return [*descending(self.precedence), *get_lineage_columns(lines)]

    def winners(self, lines: DataFrame) -> DataFrame:
        """Deduplicate by key, keeping the top-ranked record whether or not it is valid."""
        return keep_first(self.records(lines), [self.key], self.ranking(lines))

    def clean_columns(self, is_valid: Column) -> dict[str, Column]:
        """Return the cleaned row's expressions by column name. Derived columns are null for invalid records."""
        derived = {
            name: F.when(is_valid, value).alias(name)
            for name, value in self.derived().items()
        }
        return {**{name: F.col(name) for name in self.fields}, **derived}


def _extract_line_key() -> Column:
    """Extract the first field of ``line``. The split is needed to replace invalid UTF-8 as :meth:`Feed.parsed` does."""
    return F.get(F.split(F.substring_index("line", ",", 1), ","), 0)


def split_by_hot_keys(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split data lines into those with regular keys and those with hot keys, which are too frequent for one task."""
    keyed = data_lines(lines).withColumn("_key", _extract_line_key())
    is_hot = build_hot_key_predicate(keyed, ["_key"])
    return keyed.filter(~is_hot).drop("_key"), keyed.filter(is_hot).drop("_key")


def quarantine_columns(
    lines: DataFrame, reason: Column, line: Column
) -> dict[str, Column]:
    """Build the quarantine columns. ``file`` holds the file ID or name, so all sources share one schema."""
    file, line_no = map(F.col, get_lineage_columns(lines))
    return {
        "file": file.cast("string"),
        "line_no": line_no,
        "reason": reason,
        "line": line,
    }


def _extract_date_parts(date_text: Column) -> dict[str, Column]:
    return {
        name: F.substring_index(F.substring_index(date_text, "-", position), "-", -1)
        for position, name in enumerate(DATE_PARTS, start=1)
    }


def _profile_rejection_reason() -> Column:
    has_three_parts = has_min_parts("signup_date", "-", 3) & ~has_min_parts(
        "signup_date", "-", 4
    )
    return F.when(F.col("email") == MISSING_EMAIL, "null_email").when(
        ~has_three_parts, "bad_date"
    )


def _derive_profile_columns() -> dict[str, Column]:
    return _extract_date_parts(F.col("signup_date"))


def transaction_defect(
    amount: str = "amount", transaction_date: str = "transaction_date"
) -> Column:
    """Return the rejection reason for a transaction with these raw fields, or null if it is valid."""
    return (
        F.when(~money.is_number(amount), "bad_amount")
        .when(~money.in_range(F.col(amount).try_cast("double")), "out_of_range")
        .when(
            ~has_min_parts(F.substring_index(transaction_date, " ", 1), "-", 3),
            "bad_date",
        )
    )


def _derive_transaction_columns() -> dict[str, Column]:
    amount = F.col("amount").try_cast("double")
    return {
        "amount": amount,
        "category": clean_category("category"),
        "is_large_transaction": money.is_large(amount),
        **_extract_date_parts(F.substring_index("transaction_date", " ", 1)),
    }


PROFILE = Feed(
    name="profile",
    fields=("customer_id", "first_name", "last_name", "email", "signup_date"),
    precedence=("signup_date", "email", "last_name", "first_name"),
    defect=_profile_rejection_reason,
    derived=_derive_profile_columns,
)

# Deduplication keeps the greatest category, not the latest date, because existing tables were built that way.
# Use ``TRANSACTION.decided_by("transaction_date")`` to keep the latest record instead.
TRANSACTION = Feed(
    name="transaction",
    fields=("transaction_id", "customer_id", "transaction_date", "amount", "category"),
    precedence=("category", "transaction_date", "amount", "customer_id"),
    defect=transaction_defect,
    derived=_derive_transaction_columns,
    unreadable=("bad_amount", "bad_date"),
)

FEEDS = {feed.name: feed for feed in (PROFILE, TRANSACTION)}


def parse_transactions_with_amount(lines: DataFrame) -> DataFrame:
    """Return the transaction records that have a valid ``amount``, cast to double."""
    transactions = with_column_once(
        TRANSACTION.records(lines), "amount", money.parse_amount("amount")
    )
    return transactions.filter(money.in_range("amount"))


def parse_transactions_with_timestamp(lines: DataFrame) -> DataFrame:
    """Return the :func:`parse_transactions_with_amount` rows that have a valid timestamp, added as ``moment``."""
    return with_non_null_column(
        parse_transactions_with_amount(lines),
        "moment",
        dates.exact_timestamp("transaction_date"),
    )
