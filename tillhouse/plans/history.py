"""Type 2 slowly changing dimension (SCD) history of each customer's names and email.

A ``states`` side table stores one row per customer and day, including days with no change. Those rows
are needed because a late-arriving older state can turn an unchanged day into a change.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.feeds import MISSING_EMAIL, PROFILE
from tillhouse.functions.dates import parse_strict_date
from tillhouse.functions.text import is_non_empty
from tillhouse.operators.columns import with_non_null_column
from tillhouse.operators.dedup import descending, keep_first
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Table

_TRACKED_COLUMNS = ("first_name", "last_name", "email")


def _deduplicate_daily_states(states: DataFrame) -> DataFrame:
    return keep_first(
        states,
        ["customer_id", "valid_from"],
        descending(["email", "last_name", "first_name"]),
    )


def extract_daily_states(lines: DataFrame) -> DataFrame:
    """Extract one state per customer and day from the valid profile lines."""
    valid_profiles = PROFILE.records(lines).filter(
        is_non_empty("customer_id") & (F.col("email") != MISSING_EMAIL)
    )
    dated_profiles = with_non_null_column(
        valid_profiles, "valid_from", parse_strict_date("signup_date")
    )
    return _deduplicate_daily_states(
        dated_profiles.select("customer_id", "valid_from", *_TRACKED_COLUMNS)
    )


def versions(states: DataFrame) -> DataFrame:
    """Drop consecutive duplicate states, then assign version numbers and validity periods.

    A customer has at most one state per day, so the number of days bounds each window partition.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("valid_from")
    state = F.struct(*_TRACKED_COLUMNS)
    changed_states = states.withColumn(
        "repeats", state.eqNullSafe(F.lag(state).over(customer_window))
    ).filter(~F.col("repeats"))
    return changed_states.select(
        "customer_id",
        F.row_number().over(customer_window).alias("version"),
        *_TRACKED_COLUMNS,
        "valid_from",
        F.lead("valid_from").over(customer_window).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def merge_into_history(lines: DataFrame, target: str) -> DataFrame:
    """Merge a batch of profile lines into the history table ``target`` and return its rows.

    Only customers in the batch are recomputed. Batches may arrive out of order or be replayed.
    """
    history_table = Table(lines.sparkSession, target)
    states_table = history_table.side_table("states")
    states = extract_daily_states(lines)
    if states_table.exists():
        states = materialize(states)
        existing_states = states_table.read(among=states.select("customer_id"))
        states = _deduplicate_daily_states(states.unionByName(existing_states))
    staged_states = states_table.stage(states)
    history_table.merge(versions(staged_states.read()), ["customer_id"])
    states_table.merge(staged_states, ["customer_id"])
    return history_table.read()
