"""Store intermediate results in the cluster's shared folder so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tillhouse.sources.storage import FreshFolder

_scoped_folders: ContextVar[list[FreshFolder] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a session on one machine may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> FreshFolder:
    """Return a uniquely named scratch location under the shared folder."""
    folder = FreshFolder(spark, get_shared_folder(spark), f"tillhouse-{label}")
    created_folders = _scoped_folders.get()
    if created_folders is not None:
        created_folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the ``with`` block on exit.

    DataFrames built in the block may read from these folders, so write them out before the block exits.
    """
    created_folders: list[FreshFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch folder and read it back, computing it once and truncating its lineage."""
    folder = create_scratch_folder(rows.sparkSession, "rows")
    rows.write.parquet(folder.uri)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.uri)


def _estimate_memory_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's in-memory size as 8 bytes plus any nested or variable-length data."""
    if isinstance(data_type, StructType):
        payload_bytes = sum(
            (
                _estimate_memory_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            F.lit(0),
        )
    elif isinstance(data_type, ArrayType):
        payload_bytes = F.aggregate(
            value,
            F.lit(0),
            lambda acc, element: acc
            + _estimate_memory_bytes(element, data_type.elementType),
        )
    elif isinstance(data_type, (StringType, BinaryType, MapType)):
        payload_bytes = F.octet_length(value.cast("string"))
    else:
        return F.lit(8)
    return 8 + F.zeroifnull(payload_bytes)


def materialize_with_size(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the estimated in-memory size in bytes.

    Rows are measured as they are written, so file compression cannot make a large table appear small.
    """
    observation = Observation()
    row_bytes = sum(
        _estimate_memory_bytes(rows[column.name], column.dataType)
        for column in rows.schema
    )
    materialized_df = materialize(
        rows.observe(observation, F.sum(row_bytes).alias("bytes"))
    )
    return materialized_df, observation.get["bytes"] or 0


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
