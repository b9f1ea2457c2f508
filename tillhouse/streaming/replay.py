"""Backfill a streaming job by replaying stored rows in several deliveries of a manageable size."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.session import shuffle_partitions
from tillhouse.sources.deliveries import arrival_period
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.streaming.runtime import drain, read_stream, starting_with

_BYTES_PER_STATE_PARTITION = 16 * 1024 * 1024

# Input stored in arrival order yields few files per delivery, and tasks can only split those by row group.
_ROW_GROUP_BYTES = 2 * 1024 * 1024


def _assign_delivery(df: DataFrame, deliveries: int) -> Column:
    """Assign each row a delivery number, by arrival time if available and otherwise evenly by hash."""
    for arrival_col in ("landed_at", "uploaded_at"):
        if arrival_col in df.columns:
            return arrival_period(df, arrival_col, deliveries)
    return F.pmod(F.hash(*df.columns), F.lit(deliveries))


def _choose_state_partitions(spark: SparkSession, input_bytes: int) -> int:
    """Choose the number of state partitions from the input size, capped at the shuffle partition count.

    Spark can't coalesce small state partitions, and each writes several files per batch. The count is
    rounded up to a multiple of the core count so that cores don't sit idle during the last wave of tasks.
    """
    cores = spark.sparkContext.defaultParallelism
    partitions_per_core = max(
        math.ceil(input_bytes // _BYTES_PER_STATE_PARTITION / cores), 1
    )
    return min(partitions_per_core * cores, shuffle_partitions(spark))


def replay(
    start_job: Callable[..., list[StreamingQuery]],
    *tables: DataFrame,
    deliveries: int = 3,
) -> None:
    """Replay ``tables`` through a streaming job, calling ``start_job`` with one stream per table.

    The job is started for each delivery, processes it as one micro-batch and stops, so every run after
    the first resumes from the checkpoint.
    """
    spark = tables[0].sparkSession
    folders = [create_scratch_folder(spark, "replay") for _ in tables]
    for df, folder in zip(tables, folders):
        assigned_df = df.withColumn("delivery", _assign_delivery(df, deliveries))
        writer = assigned_df.write.option("parquet.block.size", _ROW_GROUP_BYTES)
        writer.parquet(f"{folder.uri}/waiting", partitionBy="delivery")
    num_partitions = _choose_state_partitions(
        spark, sum(folder.size() for folder in folders)
    )

    for delivery in range(deliveries):
        streams = []
        for df, folder in zip(tables, folders):
            staging_dir = folder / f"waiting/delivery={delivery}"
            inbox_dir = folder / f"inbox/{delivery}"
            if not staging_dir.exists():
                df.limit(0).write.parquet(staging_dir.uri)
            staging_dir.move_to(inbox_dir)
            streams.append(
                read_stream(
                    spark,
                    f"{folder.uri}/inbox",
                    df.schema.toDDL(),
                    inbox_dir.count("*.parquet"),
                )
            )
        with starting_with(
            spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            queries = start_job(*streams)
        drain(queries)

    for folder in folders:
        folder.remove()
