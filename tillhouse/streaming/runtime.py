"""Helpers for reading folders as streams and writing streams exactly once across restarts.

A job's offsets and state are stored in ``_checkpoints`` under its target table, on the same shared storage.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from threading import RLock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.session import settings
from tillhouse.sources.folders import NO_MAX_FILE_AGE_OPTIONS
from tillhouse.sources.scratch import scratch_scope
from tillhouse.sources.tables import Progress, Table

Trigger = Mapping[str, object]

# Process all available data, then stop. ``{"processingTime": "1 minute"}`` keeps a job running instead.
AVAILABLE_NOW: Trigger = {"availableNow": True}

# There is no watermark, so state never expires. RocksDB keeps it on disk rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_query_start_lock = RLock()


def read_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the Parquet files under ``path`` recursively, reading each file once regardless of its age."""
    options = {
        "recursiveFileLookup": "true",
        "maxFilesPerTrigger": str(files_per_batch),
        **NO_MAX_FILE_AGE_OPTIONS,
    }
    return spark.readStream.schema(schema).options(**options).parquet(path)


def batch_timestamp() -> Column:
    """Return the micro-batch's planning time, which identifies the batch and is stable across retries."""
    return F.current_timestamp()


@contextmanager
def starting_with(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Apply temporary settings that queries started in the block inherit. The state store defaults to RocksDB."""
    with _query_start_lock:
        defaults = {
            name: value
            for name, value in _STATE_SETTINGS.items()
            if spark.conf.get(name, None) is None
        }
        with settings(spark, {**defaults, **values}):
            yield


def for_each_batch(
    stream_df: DataFrame,
    target: str,
    write_batch: Callable[[DataFrame, Table, Progress], object],
    trigger: Trigger,
    output_mode: str = "update",
) -> StreamingQuery:
    """Start a query that calls ``write_batch(batch_df, table, progress)`` for each micro-batch.

    Spark retries an interrupted batch. Passing ``progress`` on to the table's write makes it
    idempotent: the retry is a no-op if the first attempt already committed.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        progress = {
            spark.sparkContext.getLocalProperty("sql.streaming.queryId"): batch_id
        }
        table = Table(spark, target)
        if table.has_reached(progress):
            # The rows are already written, but the batch must still be evaluated for Spark to commit its state.
            batch_df.write.format("noop").mode("append").save()
        with scratch_scope():
            write_batch(batch_df, table, progress)

    checkpoint = Table(spark, target).root / "_checkpoints"
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint.uri)
    )
    with starting_with(spark, {}):
        return writer.trigger(**trigger).start()


def append_to_side_table(
    stream_df: DataFrame, target: str, name: str, trigger: Trigger
) -> StreamingQuery:
    """Start a query that appends a stream to the side table ``name`` of ``target``."""
    side_table_uri = Table(stream_df.sparkSession, target).side_table(name).root.uri
    return for_each_batch(
        stream_df,
        side_table_uri,
        lambda df, table, progress: table.append(df, progress),
        trigger,
    )


def drain(queries: list[StreamingQuery]) -> None:
    """Wait for the queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
