"""Checks on the arrival time and frequency of files and transactions."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.feeds import TRANSACTION
from tillhouse.functions import dates
from tillhouse.operators.dedup import keep_first
from tillhouse.operators.joins import Lookup
from tillhouse.sources.deliveries import ARRIVAL_ORDER, data_lines
from tillhouse.sources.scratch import materialize


def find_duplicate_files(objects: DataFrame) -> DataFrame:
    """Return non-empty files that are byte-identical to an earlier upload, with the original's name.

    Contents are read once and compared by SHA-256, so only digests are shuffled.
    """
    digests = materialize(
        objects.select(
            "object_name",
            F.unix_micros("uploaded_at").alias("micros"),
            F.octet_length("content").cast("bigint").alias("size_bytes"),
            F.sha2("content", 256).alias("digest"),
        ).filter(F.col("size_bytes") > 0)
    )
    originals = (
        digests.groupBy("digest")
        .agg(
            F.min(F.struct("micros", "object_name")).alias("original"),
            F.count("*").alias("twins"),
        )
        .filter(F.col("twins") > 1)
    )
    duplicates = Lookup(originals, ["digest"]).attach(digests, "inner")
    return duplicates.filter(
        F.col("object_name") != F.col("original.object_name")
    ).select(
        "object_name",
        F.col("original.object_name").alias("original_name"),
        "size_bytes",
        F.expr("(micros - original.micros) div 1000000").alias("delay_seconds"),
    )


def build_delivery_calendar(
    raw_files: DataFrame, lines_by_feed: Mapping[str, DataFrame]
) -> DataFrame:
    """Count files and lines per feed and day over the full landing date range, including days with no deliveries."""
    tagged_lines = [
        data_lines(lines).select("file_id", F.lit(name).alias("feed"))
        for name, lines in lines_by_feed.items()
    ]
    line_counts = (
        reduce(DataFrame.unionByName, tagged_lines).groupBy("file_id", "feed").count()
    )
    files = raw_files.withColumn("landing_date", dates.to_utc_date("landed_at"))
    deliveries = (
        files.join(line_counts, ["feed", "file_id"], "left")
        .groupBy("feed", "landing_date")
        .agg(
            F.count("*").alias("files"),
            F.count_if(F.col("count").isNull()).alias("empty_files"),
            F.sum("count").alias("data_lines"),
        )
    )
    epoch_day = F.unix_date("landing_date")
    date_spine = (
        files.agg(F.sequence(F.min(epoch_day), F.max(epoch_day)).alias("days"))
        .select(F.explode("days").alias("day"))
        .select(
            F.explode(F.lit(list(lines_by_feed))).alias("feed"),
            F.date_from_unix_date("day").alias("landing_date"),
        )
    )
    last_delivery = F.max(F.when(F.col("files") > 0, epoch_day)).over(
        Window.partitionBy("feed").orderBy("landing_date")
    )
    calendar = date_spine.join(deliveries, ["feed", "landing_date"], "left").fillna(0)
    return calendar.withColumn("days_since_delivery", epoch_day - last_delivery)


def summarize_arrival_delays(lines: DataFrame) -> DataFrame:
    """Count transactions per landing date, bucketed by days between transaction date and first arrival."""
    first_seen = keep_first(
        TRANSACTION.records(lines), ["transaction_id"], ARRIVAL_ORDER
    )
    landing_date = dates.to_utc_date("landed_at")
    delays = first_seen.select(
        landing_date.alias("landing_date"),
        F.datediff(landing_date, dates.leading_date("transaction_date")).alias("delay"),
    )
    delay = F.col("delay")
    band = (
        F.when(delay.isNull(), "undated")
        .when(delay < 0, "future")
        .when(delay <= 1, "on_time")
        .when(delay <= 7, "week")
        .when(delay <= 30, "month")
        .otherwise("older")
    )
    return delays.groupBy("landing_date", band.alias("band")).agg(
        F.count("*").alias("transactions"), F.max(delay).alias("max_delay_days")
    )
