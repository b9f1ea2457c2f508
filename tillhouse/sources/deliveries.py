"""Read delivered files from a folder or a table, as objects or as numbered lines.

Lines are split on LF or CRLF and otherwise unchanged: quotes, tabs, surrounding spaces and blank lines are
preserved. Line numbers start at 1, with the header.

A source can declare its type as ``files=<location>`` or ``table=<location or name>``. Without a prefix, it is
treated as a table if it is a tillhouse or catalog table, or if its name ends in ``.parquet``. The type is never
inferred from the data files in a folder.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.functions.text import count_parts
from tillhouse.sources import folders
from tillhouse.sources.tables import Table, read_table

# Sort columns that order landed lines by arrival.
ARRIVAL_ORDER = ("landed_at", "file_id", "line_no")


def read_objects(
    spark: SparkSession, source: str
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Return one row per delivered file, and a function that reads the parts for a subset of those rows.

    ``source`` is a folder of files, or a table with one complete file per row. Parts have the format returned by
    :func:`tillhouse.sources.folders.read_parts`.
    """
    is_table, location = resolve_source(spark, source)
    if not is_table:
        uri, files = folders.list_files(spark, location)
        return files, lambda selected: folders.read_parts(uri, selected)
    part_metadata = {
        "part_no": F.lit(0).cast("bigint"),
        "first_line_no": F.lit(1).cast("bigint"),
        "is_piece": F.lit(False),
    }
    part_columns = {
        **part_metadata,
        "content": F.col("content").cast("binary"),
        "sha256": F.sha2("content", 256),
    }
    return read_table(
        spark, location, schemas.SOURCE_OBJECTS_SCHEMA
    ), lambda selected: selected.withColumns(part_columns)


def reassemble_split_lines(parts: DataFrame) -> DataFrame:
    """Reassemble long lines split across parts, returning ``object_name``, ``first_line_no`` and ``content``."""
    keys = ["object_name", "first_line_no"]
    fragments = F.sort_array(
        F.collect_list(
            F.struct("part_no", F.col("content").cast("string").alias("text"))
        )
    )
    reassembled = (
        parts.filter("is_piece")
        .groupBy(keys)
        .agg(F.array_join(fragments["text"], "").cast("binary"))
    )
    return parts.filter(~F.col("is_piece")).select(*keys, "content").union(reassembled)


def explode_lines(objects: DataFrame) -> DataFrame:
    """Explode the content of each object or part into one row per line, with ``line_no`` and ``line``."""
    text = F.replace(F.col("content").cast("string"), F.lit("\r\n"), F.lit("\n"))
    first_line_no = (
        F.col("first_line_no")
        if "first_line_no" in objects.columns
        else F.lit(1).cast("bigint")
    )
    passthrough_columns = [
        name for name in objects.columns if name not in ("content", "first_line_no")
    ]
    # A trailing newline must not produce an extra empty line.
    lines = F.slice(
        "pieces", 1, F.size("pieces") - (F.element_at("pieces", -1) == "").cast("int")
    )
    return (
        objects.withColumn("pieces", F.split(text, "\n"))
        .select("*", F.posexplode(lines).alias("position", "line"))
        .select(
            *passthrough_columns,
            (first_line_no + F.col("position")).alias("line_no"),
            "line"
        )
    )


def to_landed_lines(objects: DataFrame) -> DataFrame:
    """Convert objects to the landed lines schema. ``file_id`` is a hash of the object name."""
    file_columns = [
        F.xxhash64("object_name").alias("file_id"),
        F.col("uploaded_at").alias("landed_at"),
    ]
    return explode_lines(objects).select(*file_columns, "line_no", "line")


def read_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read one feed's lines from a landed lines table, a text file or a folder of text files."""
    is_table, location = resolve_source(spark, source)
    return (
        read_table(spark, location, schemas.LINES_SCHEMA)
        if is_table
        else explode_lines(folders.read_text(spark, location))
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Drop the first line of each file as its header, regardless of content."""
    return lines.filter(F.col("line_no") != 1)


def get_lineage_columns(lines: DataFrame) -> list[str]:
    """Return the two lineage column names: the file id or name, and the line number."""
    return ["file_id" if "file_id" in lines.columns else "object_name", "line_no"]


def arrival_period(df: DataFrame, timestamp_column: str, num_periods: int) -> Column:
    """Split the arrival time range into equal periods and return each row's zero-based period index."""
    epoch_seconds = F.unix_seconds(timestamp_column)
    start, end = df.agg(
        F.zeroifnull(F.min(epoch_seconds)), F.zeroifnull(F.max(epoch_seconds))
    ).first()
    return F.floor((epoch_seconds - start) * num_periods / (end - start + 1))


def scan_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read data lines, with field counts, from a folder of text files or the known feeds in an objects table."""
    is_table, location = resolve_source(spark, source)
    if is_table:
        objects = read_table(spark, location, schemas.SOURCE_OBJECTS_SCHEMA)
        lines = explode_lines(objects.filter(F.col("feed").isin(*schemas.FEED_NAMES)))
    else:
        lines = read_lines(spark, source)
    return data_lines(lines).select(
        "object_name", "line_no", "line", count_parts("line", ",").alias("field_count")
    )


def resolve_source(spark: SparkSession, source: str) -> tuple[bool, str]:
    """Return whether ``source`` is a table, and its location or name."""
    source_type, separator, location = source.partition("=")
    if separator and source_type in ("files", "table"):
        return source_type == "table", location
    if source.rstrip("/").endswith(".parquet"):
        return True, source
    if source.replace(".", "_").isidentifier() and spark.catalog.tableExists(source):
        return True, source
    return ("/" in source or source.isidentifier()) and Table(
        spark, source
    ).exists(), source
