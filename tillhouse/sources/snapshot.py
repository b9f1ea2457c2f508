"""Read a snapshot folder containing the shop's six tables, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.tables import adopt


def location(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a snapshot table with its declared schema."""
    return spark.read.schema(schemas.SCHEMAS_BY_TABLE[name]).parquet(
        location(data_dir, name)
    )


def profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "stored_profiles")


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "stored_transactions")


def create_writable_copy(spark: SparkSession, data_dir: str, name: str) -> str:
    """Create a scratch table from a snapshot table and return its URI. The snapshot is never modified."""
    target = create_scratch_folder(spark, name).uri
    adopt(spark, location(data_dir, name), target, schemas.SCHEMAS_BY_TABLE[name])
    return target
