"""Register files in the session catalog so they can be queried with plain SQL, without this library."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import SparkSession

from tillhouse.operators.changes import ACTION, DELETED
from tillhouse.sources.files import Files


def _quote_identifier(*parts: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in parts)


def get_table_folder(spark: SparkSession, name: str) -> str:
    """Return a named table's storage folder, separate from the managed table location that Spark may delete."""
    database, _, table = name.lower().rpartition(".")
    database = _quote_identifier(database or spark.catalog.currentDatabase())
    return f"{spark.catalog.getDatabase(database).locationUri}/tillhouse.tables/{table}"


def get_table_type(spark: SparkSession, name: str) -> str | None:
    """Return ``TABLE`` or ``VIEW``, or None if the name is not in the catalog."""
    identifier = _quote_identifier(*name.split("."))
    if not spark.catalog.tableExists(identifier):
        return None
    return (
        "TABLE"
        if spark.catalog.getTable(identifier).tableType in ("MANAGED", "EXTERNAL")
        else "VIEW"
    )


def _differs_in_location_only(identifier: str, files: Files) -> bool:
    metadata = {
        row.col_name: row.data_type
        for row in files.spark.sql(f"DESCRIBE EXTENDED {identifier}").collect()
    }
    is_partitioned_or_bucketed = (
        "# Partition Information" in metadata or "Num Buckets" in metadata
    )
    is_plain_parquet = (
        metadata.get("Provider") == "parquet" and not is_partitioned_or_bucketed
    )
    return (
        is_plain_parquet
        and files.spark.table(identifier).schema.simpleString()
        == files.schema.simpleString()
    )


def _build_view_sql(
    files: Files, change_sets: Sequence[str], key: Sequence[str]
) -> str:
    """Build a SQL query that unions the data folders and applies the change sets."""

    def build_scan_sql(folder: str, recency: int) -> str:
        partition_col, _, partition_value = folder.rpartition("/")[2].partition("=")
        action = (
            ACTION
            if recency and ACTION in files.spark.read.parquet(folder).columns
            else "NULL"
        )
        select_exprs = [
            (
                f"'{partition_value}'"
                if files.base and name == partition_col
                else _quote_identifier(name)
            )
            for name in files.schema.names
        ]
        return f"SELECT {', '.join(select_exprs)}, {action}, {recency} FROM parquet.{_quote_identifier(folder)}"

    typed_nulls = [
        f"CAST(NULL AS {column.dataType.simpleString()}) AS {_quote_identifier(column.name)}"
        for column in files.schema
    ]
    scans = [
        f"SELECT {', '.join(typed_nulls)}, '' AS _action, 0 AS _recency WHERE false"
    ]
    scans += [build_scan_sql(folder, 0) for folder in files.folders]
    scans += [
        build_scan_sql(folder, recency) for recency, folder in enumerate(change_sets, 1)
    ]
    max_recency = (
        f"max(_recency) OVER (PARTITION BY {', '.join(map(_quote_identifier, key))})"
        if change_sets
        else "0"
    )
    return f"""SELECT {", ".join(map(_quote_identifier, files.schema.names))}
        FROM (SELECT *, {max_recency} AS _latest FROM ({" UNION ALL ".join(scans)}))
        WHERE _recency = _latest AND _action IS DISTINCT FROM '{DELETED}'"""


def register_in_catalog(
    name: str, files: Files, change_sets: Sequence[str] = (), key: Sequence[str] = ()
) -> None:
    """Register the files as ``name``: an external table for one unpartitioned folder without changes, else a view.

    A compatible existing entry is altered in place. Any other entry, regardless of who created it, is renamed to
    ``<name>_replaced_<id>`` once its replacement is ready, and its files are preserved.
    """
    spark = files.spark
    existing_type = get_table_type(files.spark, name)
    identifier, staging_identifier, backup_identifier = (
        _quote_identifier(*f"{name}{suffix}".split("."))
        for suffix in ("", f"_draft_{uuid4().hex}", f"_replaced_{uuid4().hex}")
    )
    if len(files.folders) == 1 and not files.base and not change_sets:
        location = (
            "'" + files.folders[0].replace("\\", "\\\\").replace("'", "\\'") + "'"
        )
        new_type = "TABLE"
        definition = (
            f"({files.schema.toNullable().toDDL()}) USING parquet LOCATION {location}"
        )
        if existing_type == new_type and _differs_in_location_only(identifier, files):
            spark.sql(f"ALTER TABLE {identifier} SET LOCATION {location}")
            return
    else:
        new_type = "VIEW"
        definition = f"AS {_build_view_sql(files, change_sets, key)}"
        if existing_type == new_type:
            spark.sql(f"ALTER VIEW {identifier} {definition}")
            return

    spark.sql(
        f"CREATE {new_type} {staging_identifier if existing_type else identifier} {definition}"
    )
    if existing_type:
        spark.sql(f"ALTER {existing_type} {identifier} RENAME TO {backup_identifier}")
        try:
            spark.sql(f"ALTER {new_type} {staging_identifier} RENAME TO {identifier}")
        except BaseException:
            spark.sql(
                f"ALTER {existing_type} {backup_identifier} RENAME TO {identifier}"
            )
            raise
