"""Incrementally update the raw and silver layers as files and lines arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.feeds import FEEDS, Feed
from tillhouse.operators.changes import mark_deletes
from tillhouse.operators.columns import with_column_once
from tillhouse.operators.joins import Lookup
from tillhouse.schemas import FEED_NAMES
from tillhouse.sources.deliveries import data_lines, explode_lines
from tillhouse.sources.tables import Progress, Table
from tillhouse.streaming.runtime import (
    AVAILABLE_NOW,
    Trigger,
    batch_timestamp,
    for_each_batch,
    append_to_side_table,
)


def ingest_files(
    objects_df: DataFrame,
    target: str,
    listing_df: DataFrame | None = None,
    trigger: Trigger = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Append the data lines of each uploaded feed file to ``target``, with the file name and line numbers.

    Files whose names are in ``listing_df`` or were already ingested by this job are rejected. Every upload is
    recorded in the ``receipts`` side table as ``copied`` or ``refused``. File names are tracked in streaming state.
    """
    uploads_df = objects_df.filter(F.col("feed").isin(*FEED_NAMES))
    listed_names_df = (
        objects_df.sparkSession.range(0).select(F.lit("").alias("object_name"))
        if listing_df is None
        else listing_df
    )
    listing_lookup = Lookup(
        listed_names_df.select(
            "object_name", F.lit(True).alias("is_listed")
        ).distinct(),
        ["object_name"],
    )

    def append_raw_lines(
        batch_df: DataFrame, raw_table: Table, progress: Progress
    ) -> None:
        raw_table.append(
            data_lines(
                explode_lines(
                    listing_lookup.attach(batch_df, "left_anti", is_hot=F.lit(False))
                )
            ),
            progress,
        )

    def append_receipts(
        batch_df: DataFrame, receipts_table: Table, progress: Progress
    ) -> None:
        status = F.when(
            (F.col("earlier") == 0) & F.col("is_listed").isNull(), "copied"
        ).otherwise("refused")
        receipts_df = listing_lookup.attach(batch_df, is_hot=F.lit(False)).withColumn(
            "status", status
        )
        receipts_table.append(
            receipts_df.select(
                "object_name", "upload.feed", "upload.uploaded_at", "status"
            ),
            progress,
        )

    grouped_uploads = uploads_df.withColumn("batch", batch_timestamp()).groupBy(
        "object_name"
    )
    history_df = grouped_uploads.agg(
        F.sort_array(F.collect_list(F.struct("batch", "uploaded_at", "feed"))).alias(
            "uploads"
        )
    )
    exploded_df = history_df.select(
        "*", F.posexplode("uploads").alias("earlier", "upload")
    )
    new_uploads_df = exploded_df.filter(
        F.col("upload.batch") == F.array_max("uploads.batch")
    ).drop("uploads")
    receipts_uri = (
        Table(objects_df.sparkSession, target).side_table("receipts").root.uri
    )
    return [
        for_each_batch(
            uploads_df.dropDuplicates(["object_name"]),
            target,
            append_raw_lines,
            trigger,
        ),
        for_each_batch(new_uploads_df, receipts_uri, append_receipts, trigger),
    ]


def count_landed_lines(lines: DataFrame) -> DataFrame:
    """Count the data lines, lines with missing fields, and characters in each ingested file."""
    is_short = F.coalesce(
        *[
            F.when(F.col("feed") == name, feed.is_short())
            for name, feed in FEEDS.items()
        ]
    )
    return lines.groupBy("object_name", "feed").agg(
        F.count("*").alias("data_lines"),
        F.count_if(is_short).alias("short_lines"),
        F.sum(F.length("line")).alias("characters"),
    )


def maintain_clean_table(
    lines: DataFrame, feed: Feed, target: str, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Incrementally update ``target`` to match a full load of all lines received so far.

    Streaming state stores the highest-precedence raw record per key, valid or not. If it is invalid, the key's
    row is deleted and lower-precedence records that arrive later are still ignored. Lines with missing fields
    go to the ``quarantine`` side table.
    """
    deduplicated_df = (
        feed.records(lines)
        .groupBy(feed.key)
        .agg(F.max(F.struct(*feed.precedence)).alias("winner"))
    )
    validated_df = with_column_once(
        deduplicated_df.select(feed.key, "winner.*"), "is_valid", feed.defect().isNull()
    )
    is_valid = F.col("is_valid")
    changes_df = mark_deletes(
        validated_df.select(*feed.clean_columns(is_valid).values(), is_valid), ~is_valid
    ).drop("is_valid")

    def merge_batch(batch_df: DataFrame, table: Table, progress: Progress) -> None:
        table.merge(batch_df, [feed.key], progress)

    return [
        for_each_batch(changes_df, target, merge_batch, trigger),
        append_to_side_table(feed.short_lines(lines), target, "quarantine", trigger),
    ]
