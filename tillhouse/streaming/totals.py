"""Incrementally maintain spending totals from a stream of transaction lines.

The state holds the top-ranked record for each transaction, and the totals. When a duplicate supersedes
a record, the old amount is retracted from its group. A micro-batch reads no table, and writes only the totals
that it has updated.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.feeds import TRANSACTION, parse_transactions_with_timestamp
from tillhouse.functions import dates, money
from tillhouse.functions.text import clean_category
from tillhouse.operators.changes import mark_deletes
from tillhouse.plans.totals import signed_measures
from tillhouse.sources.tables import Progress, Table
from tillhouse.streaming.runtime import (
    AVAILABLE_NOW,
    Trigger,
    for_each_batch,
    append_to_side_table,
    starting_with,
)
from tillhouse.streaming.winners import (
    CHAINED_AGGREGATE_SETTINGS,
    text_sort_key,
    inverted_number_sort_key,
    track_top_records,
    sum_top_records,
)


def _maintain_totals(
    top_records_df: DataFrame, group_by: Sequence[str], target: str, trigger: Trigger
) -> StreamingQuery:
    def merge_batch(batch_df: DataFrame, table: Table, progress: Progress) -> None:
        table.merge(
            mark_deletes(batch_df, F.col("transactions") == 0), group_by, progress
        )

    totals_df = sum_top_records(
        top_records_df, group_by, signed_measures(), counts=F.col("amount").isNotNull()
    )
    with starting_with(top_records_df.sparkSession, CHAINED_AGGREGATE_SETTINGS):
        return for_each_batch(
            totals_df.withColumn("total_amount", money.cents_to_amount("cents")),
            target,
            merge_batch,
            trigger,
        )


def maintain_customer_totals(
    lines: DataFrame, target: str, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Maintain each customer's valid transaction count, large transaction count and total amount in ``target``.

    If a transaction's top-ranked record is invalid, it is excluded and still supersedes its duplicates.
    Short lines go to the ``quarantine`` side table.
    """
    valid_amount = F.when(
        TRANSACTION.defect().isNull(), money.parse_amount("amount")
    ).alias("amount")
    sort_key = text_sort_key(*TRANSACTION.precedence)
    top_records_df = track_top_records(
        TRANSACTION.records(lines),
        TRANSACTION.key,
        sort_key,
        "customer_id",
        valid_amount,
    )
    return [
        _maintain_totals(top_records_df, ["customer_id"], target, trigger),
        append_to_side_table(
            TRANSACTION.short_lines(lines), target, "quarantine", trigger
        ),
    ]


def maintain_daily_category_totals(
    lines: DataFrame,
    target: str,
    max_delay_hours: int = 72,
    trigger: Trigger = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Maintain daily spending per category in ``target``, using the first on-time line of each transaction id.

    Lines that landed more than ``max_delay_hours`` after their event time go to the ``late`` side table.
    Lateness comes from each line's own timestamps, not a watermark, so it is independent of batch boundaries.
    """
    transactions_df = parse_transactions_with_timestamp(lines)
    delay_seconds = (F.unix_micros("landed_at") - F.unix_micros("moment")) / 1e6
    is_late = delay_seconds > max_delay_hours * dates.SECONDS_PER_HOUR
    sort_key = inverted_number_sort_key(
        F.unix_micros("landed_at"), F.col("file_id"), F.col("line_no")
    )
    value_cols = [
        dates.to_utc_date("moment").alias("business_date"),
        clean_category("category").alias("category"),
        "amount",
    ]
    top_records_df = track_top_records(
        transactions_df.filter(~is_late), TRANSACTION.key, sort_key, *value_cols
    )
    return [
        _maintain_totals(
            top_records_df, ["business_date", "category"], target, trigger
        ),
        append_to_side_table(
            transactions_df.filter(is_late).select(lines.columns),
            target,
            "late",
            trigger,
        ),
    ]
