"""Versioned tables of plain Parquet files with atomic commits.

Spark's overwrite mode deletes the old files before the new ones exist, and its append mode exposes files
one at a time. Here, Spark first writes to a new folder, and the write is then committed by a small numbered
manifest that lists the table's current folders::

    <table>/_data/write=<id>/part-*.parquet
    <table>/_versions/<number>.json

A failed run commits nothing, so readers still see the previous version. Files are never modified or
deleted. This is the only module that would need replacing to use Delta Lake or Iceberg where available.
"""

import json
from bisect import bisect_left
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import pairwise
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.operators.changes import ACTION, apply_changes, merge_change_sets
from tillhouse.operators.joins import join_null_safe
from tillhouse.sources import names
from tillhouse.sources.files import Files, write_files
from tillhouse.sources.storage import Location

# Pending change sets are merged on read, so this many sets, each covering the same number of merges,
# are compacted into one.
SETS_PER_FOLD = 8

# A DataFrame is written out when added to a table. Files are only referenced, never copied.
Rows = DataFrame | Files

# The sequence number of the last input committed to a table, per writer.
Progress = Mapping[str, int]


class SchemaMismatchError(ValueError):
    """The input's column names or types do not match the target table's schema."""


@dataclass(frozen=True)
class TableVersion:
    """The manifest for one version of a table.

    ``progress`` is committed atomically with the data, so a restarted writer can skip inputs
    that were already applied.
    """

    number: int = 0
    schema: dict = field(default_factory=dict)
    partition_by: str | None = None
    folders: Sequence[str] = ()
    key: Sequence[str] = ()
    change_sets: Sequence[str] = ()
    merges: int = 0
    progress: Progress = field(default_factory=dict)


class Table:
    """A table identified by path or by name. Named tables are also registered in the session catalog.

    An instance sees the version that was current when it was opened, plus its own writes. A write raises
    ``FileExistsError`` if another writer has committed since. Any write creates the table if it does not exist.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = None if "/" in name else name
        self.root = Location(
            spark, names.get_table_folder(spark, name) if self.name else name
        )
        self.data = self.root / "_data"
        self.version = self._load(self._latest_number())

    def exists(self) -> bool:
        return self.version.number > 0

    def has_reached(self, progress: Progress | None) -> bool:
        committed = self.version.progress
        return bool(progress) and all(
            committed.get(writer, -1) >= number for writer, number in progress.items()
        )

    def side_table(self, name: str) -> "Table":
        """Return an auxiliary table stored under this one, such as its quarantine table."""
        return Table(self.spark, f"{self.root.uri}/_{name}")

    def read(
        self, number: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the current version, or time travel to version ``number`` if only merges have followed it.

        ``among`` filters the result to the given merge key values before any shuffle.
        """
        version = self.version if number is None else self._load(number)
        if list(version.folders) != list(self.version.folders):
            raise ValueError(
                f"{self.root.uri} has been rewritten or appended to since version {number}"
            )
        base_df = _filter_by_keys(self._files(version).read(), among)
        if not version.change_sets:
            return base_df
        return apply_changes(
            base_df, self._changes(version, version.change_sets, among), version.key
        ).select(base_df.columns)

    def read_or_empty(self, schema: StructType) -> DataFrame:
        """Read the table, or return an empty DataFrame with ``schema`` if it does not exist yet."""
        return self.read() if self.exists() else Files(self.spark, [], schema).read()

    def plain_folders(self) -> Sequence[str]:
        """Return the table's data folders for external tools to read directly."""
        if self.version.change_sets:
            raise ValueError(
                f"{self.root.uri} has merges that only this library applies; compact it first"
            )
        return self._files(self.version).folders

    def history(self, count: int) -> list[TableVersion]:
        """Return the latest ``count`` versions, newest first."""
        return [
            self._load(number) for number in range(self.version.number, 0, -1)[:count]
        ]

    def changes_since(self, number: int) -> DataFrame | None:
        """Return the net changes merged since version ``number``, or None if any other kind of write occurred."""
        version_pairs = list(
            pairwise(map(self._load, range(number, self.version.number + 1)))
        )
        if not (number and self.version.key) or any(
            prev.folders != curr.folders or prev.merges > curr.merges
            for prev, curr in version_pairs
        ):
            return None
        return self._changes(
            self.version,
            [
                curr.change_sets[-1]
                for prev, curr in version_pairs
                if curr.merges > prev.merges
            ],
        )

    def stage(self, rows: Rows, partition_by: str | None = None) -> Files:
        """Write rows to the table's data folder without committing them."""
        if isinstance(rows, Files):
            return rows
        return write_files(
            rows, self.data / f"write={uuid4().hex}", "parquet", partition_by
        )

    def replace(
        self,
        rows: Rows,
        partition_by: str | None = None,
        progress: Progress | None = None,
    ) -> "Table":
        """Overwrite the table with ``rows``, optionally partitioned by ``partition_by``."""
        files = self.stage(rows, partition_by)
        metadata = {
            "schema": files.schema.jsonValue(),
            "partition_by": partition_by,
            "merges": 0,
        }
        return self._publish(
            replace(self.version, folders=files.folders, change_sets=(), **metadata),
            progress,
        )

    def append(self, rows: Rows, progress: Progress | None = None) -> DataFrame:
        """Append ``rows`` unless ``progress`` has already been committed. Returns the appended rows."""
        if self.has_reached(progress):
            return self.read().limit(0)
        version = self._settled()._layout_for(rows.schema)
        staged_files = self.stage(rows, version.partition_by)
        self._publish(
            replace(version, folders=[*version.folders, *staged_files.folders]),
            progress,
        )
        return staged_files.read()

    def replace_partitions(
        self, rows: DataFrame, partition_values: Collection[str]
    ) -> "Table":
        """Overwrite the partitions in ``partition_values`` with ``rows``, keeping all other partitions' files."""
        version = self._settled()._layout_for(rows.schema)
        if not version.partition_by:
            raise ValueError(f"{self.root.uri} is not partitioned")
        retained_folders = set(version.folders) - set(
            self._files(version).partitions(*partition_values).folders
        )
        staged_files = self.stage(rows, version.partition_by)
        return self._publish(
            replace(version, folders=[*sorted(retained_folders), *staged_files.folders])
        )

    def merge(
        self, changes: Rows, key: Sequence[str], progress: Progress | None = None
    ) -> DataFrame:
        """Upsert and delete rows by key, as described in :mod:`tillhouse.operators.changes`.

        Base data files are not rewritten, and each change is rewritten O(log n) times over n merges. Without
        an ``action`` column, no rows are deleted. Returns the changes as stored.
        """
        if self.has_reached(progress):
            return self._changes(self.version, [])
        if list(self.version.key) != list(key):
            self._settled()
        version = self._layout_for(
            StructType([column for column in changes.schema if column.name != ACTION])
        )
        pending_sets = version.change_sets
        new_sets = self.stage(changes).folders
        compaction_interval = SETS_PER_FOLD
        while new_sets and version.merges and version.merges % compaction_interval == 0:
            compacted = self.stage(
                self._changes(version, pending_sets[-SETS_PER_FOLD:])
            )
            pending_sets = [*pending_sets[:-SETS_PER_FOLD], *compacted.folders]
            compaction_interval = compaction_interval * SETS_PER_FOLD
        new_version = replace(
            version,
            key=key,
            change_sets=[*pending_sets, *new_sets],
            merges=version.merges + len(new_sets),
        )
        self._publish(new_version, progress)
        return self._changes(self.version, new_sets)

    def compact(self) -> "Table":
        """Rewrite the table into evenly sized files, combining appended folders and applying pending changes."""
        partition_by = self.version.partition_by
        return self.replace(
            self.read().hint("rebalance", *filter(None, [partition_by])), partition_by
        )

    def _settled(self) -> "Table":
        return self.compact() if self.version.change_sets else self

    def _layout_for(self, schema: StructType) -> TableVersion:
        if not self.exists():
            if self.root.count("[!_.]*") or (
                self.name and names.get_table_type(self.spark, self.name)
            ):
                raise FileExistsError(
                    f"{self.name or self.root.uri} holds rows that would be hidden; adopt them first"
                )
            return TableVersion(schema=schema.jsonValue())
        table_schema = StructType.fromJson(self.version.schema)
        if {column.simpleString() for column in table_schema} != {
            column.simpleString() for column in schema
        }:
            raise SchemaMismatchError(
                f"{self.root.uri} holds {table_schema.simpleString()}, not {schema.simpleString()}"
            )
        return self.version

    def _files(self, version: TableVersion) -> Files:
        if not version.schema:
            raise FileNotFoundError(f"no table at {self.root.uri}")
        base_path = self.data.uri if version.partition_by else None
        return Files(
            self.spark,
            version.folders,
            StructType.fromJson(version.schema),
            base=base_path,
        )

    def _changes(
        self,
        version: TableVersion,
        change_sets: Sequence[str],
        among: DataFrame | None = None,
    ) -> DataFrame:
        empty_change_set = Files(
            self.spark, [], StructType.fromJson(version.schema).add(ACTION, "string")
        )
        change_files = [
            replace(empty_change_set, folders=[folder]) for folder in change_sets
        ] or [empty_change_set]
        return merge_change_sets(
            [_filter_by_keys(files.read(), among) for files in change_files],
            version.key,
        )

    def _latest_number(self) -> int:
        """Find the latest version by binary search, since streams create too many versions to list on every batch."""

        def is_missing(number: int) -> bool:
            return not self._version_file(number).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def _load(self, number: int) -> TableVersion:
        return (
            TableVersion(**json.loads(self._version_file(number).read_text()))
            if number
            else TableVersion()
        )

    def _publish(
        self, version: TableVersion, progress: Progress | None = None
    ) -> "Table":
        version = replace(
            version,
            number=self.version.number + 1,
            progress={**version.progress, **(progress or {})},
        )
        self._version_file(version.number).create_text(json.dumps(asdict(version)))
        self.version = version
        if self.name:
            names.register_in_catalog(
                self.name, self._files(version), version.change_sets, version.key
            )
        return self

    def _version_file(self, number: int) -> Location:
        return self.root / f"_versions/{number:010d}.json"


def _filter_by_keys(rows: DataFrame, among: DataFrame | None) -> DataFrame:
    return (
        rows
        if among is None
        else join_null_safe(rows, among, among.columns, "left_semi")
    )


def adopt(
    spark: SparkSession, parquet: str, target: str, schema: str | None = None
) -> Table:
    """Create the writable table ``target`` from existing Parquet files without copying or modifying them.

    ``target`` may be the folder that contains the files.
    """
    table_schema = (
        StructType.fromDDL(schema) if schema else spark.read.parquet(parquet).schema
    )
    return Table(spark, target).replace(
        Files(spark, [Location(spark, parquet).uri], table_schema)
    )


def read_table(spark: SparkSession, name: str, schema: str | None = None) -> DataFrame:
    """Read a :class:`Table`, a catalog table or view, or plain Parquet with the declared ``schema``."""
    table = Table(spark, name)
    if table.name and (names.get_table_type(spark, name) or not table.exists()):
        return spark.table(name)
    if table.exists():
        return table.read()
    return (spark.read.schema(schema) if schema else spark.read).parquet(name)
