"""Written data files and the metadata needed to read them back or add them to a table."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.sources.storage import Location


@dataclass(frozen=True)
class Files:
    """The data files in ``folders``. For ``column=value`` partition folders, ``base`` is their base path."""

    spark: SparkSession
    folders: Sequence[str]
    schema: StructType
    file_format: str = "parquet"
    base: str | None = None

    def read(self) -> DataFrame:
        if not self.folders:
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(1).select(null_columns).filter(F.lit(False))
        if self.base:
            return self._load(self.folders, basePath=self.base)
        # The first folder may be a pre-existing partitioned dataset, which Spark can't load with other paths.
        first, *others = self.folders
        return (
            self._load([first]).union(self._load(others))
            if others
            else self._load([first])
        )

    def select(self, columns: Iterable[str]) -> "Files":
        """Return a copy with the schema projected to ``columns``."""
        return replace(self, schema=StructType([self.schema[name] for name in columns]))

    def partitions(self, *values: str) -> "Files":
        """Return a copy pruned to the given partition values."""
        return replace(
            self,
            folders=[
                folder for folder in self.folders if folder.rpartition("=")[2] in values
            ],
        )

    def _load(self, folders: Sequence[str], **options: str) -> DataFrame:
        return self.spark.read.load(
            list(folders), self.file_format, self.schema, **options
        ).select(self.schema.names)


def write_files(
    rows: DataFrame,
    folder: Location,
    file_format: str = "parquet",
    partition_by: str | None = None,
) -> Files:
    """Write ``rows`` to a folder that must not already exist, optionally partitioned by ``partition_by``."""
    rows.write.save(
        folder.uri, file_format, partitionBy=partition_by, ignoreNullFields=False
    )
    if not partition_by:
        return Files(folder.spark, [folder.uri], rows.schema, file_format)
    partitions = [f"{folder.uri}/{name}" for name in folder.names(f"{partition_by}=*")]
    return Files(folder.spark, partitions, rows.schema, file_format, base=folder.uri)
