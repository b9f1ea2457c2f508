"""Read a folder of delivered files, regardless of their size, name or encoding.

Spark's built-in readers skip empty files and names that start with ``_`` or ``.``, and can only load a binary
file whole. Instead, executor tasks list and open the files directly through Arrow's file systems and return
them to Spark in parts of bounded size. The file listing is a DataFrame and is never collected to the driver.

A file's ``object_name`` is its path relative to the folder, and its ``feed`` is the top-level subfolder name.
"""

import hashlib
import io
import math
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import count, islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.schemas import FEED_NAMES
from tillhouse.session import ship_to_executors, shuffle_partitions
from tillhouse.sources.scratch import materialize
from tillhouse.sources.storage import Location

ship_to_executors(__name__)

# Spark reads Parquet in batches of 4096 rows, so that many parts must fit in a task's memory.
PART_BYTES_SETTING = "spark.tillhouse.partBytes"
DEFAULT_PART_BYTES = 128 * 1024

# Text files are split into blocks of this size, and each block is read by a single task.
BLOCK_BYTES_SETTING = "spark.tillhouse.blockBytes"
DEFAULT_BLOCK_BYTES = 64 * 1024 * 1024

# By default, a file stream ignores files more than a week older than the newest file it has seen.
NO_MAX_FILE_AGE_OPTIONS = {"maxFileAge": "10000000d"}

_COMPRESSED_NAME_PATTERN = r"\.(gz|bz2|lz4|zst)$"
_ROWS_PER_BATCH = 128


class Folder:
    """Executor-side access to a folder through an Arrow file system."""

    def __init__(self, uri: str):
        self.files, self._path = fs.FileSystem.from_uri(
            quote(re.sub("^s3[an]:", "s3:", uri), safe="/:@")
        )

    def path(self, name: str) -> str:
        return f"{self._path.rstrip('/')}/{name}"

    def open(self, name: str, unpack: bool = False) -> io.BufferedReader:
        opener = self.files.open_input_stream if unpack else self.files.open_input_file
        return io.BufferedReader(opener(self.path(name)), 1 << 20)


def map_on_executors(
    df: DataFrame, uri: str, func: Callable[..., Iterable[dict]], added_schema: str
) -> DataFrame:
    """Repartition ``df`` and call ``func(folder, **row)`` for each row, which describes a file or a file block.

    Each dict that ``func`` returns produces a copy of the input row, extended with the columns in the DDL
    string ``added_schema``.
    """
    schema = StructType([*df.schema, *StructType.fromDDL(added_schema)]).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = Folder(uri)
        results = (
            row | added
            for batch in batches
            for row in batch.to_pylist()
            for added in func(folder, **row)
        )
        while output_rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return df.repartition(shuffle_partitions(df.sparkSession), *df.columns).mapInArrow(
        map_partition, schema
    )


def _list_entries(folder: Folder, parent: str) -> Iterator[dict]:
    """List the subfolder ``parent`` if the path is empty or ends in ``/``; otherwise yield that file's entry."""
    prefix = parent[: parent.rfind("/") + 1]
    path = folder.path(parent)
    for entry in folder.files.get_file_info(
        fs.FileSelector(path) if prefix == parent else [path]
    ):
        size = None if entry.type == fs.FileType.Directory else entry.size or 0
        yield {
            "object_name": prefix + entry.base_name,
            "uploaded_at": entry.mtime,
            "size": size,
        }


def list_files(spark: SparkSession, source: str) -> tuple[str, DataFrame]:
    """Return a folder's URI and a recursive file listing with ``object_name``, ``uploaded_at`` and ``size``.

    If ``source`` is a single file, only that file is listed. Each level of subfolders requires a Spark job.
    """
    location = Location(spark, source)
    uri, _, start_path = (
        (location.uri, "", "") if location.is_folder() else location.uri.rpartition("/")
    )
    pending_df = spark.range(1, numPartitions=1).select(
        F.lit(start_path).alias("parent")
    )
    files_df = None
    while files_df is None or not pending_df.isEmpty():
        entries_df = materialize(
            map_on_executors(
                pending_df,
                uri,
                _list_entries,
                "object_name string, uploaded_at timestamp, size bigint",
            )
        )
        new_files_df = entries_df.where(F.col("size").isNotNull()).drop("parent")
        files_df = new_files_df if files_df is None else files_df.union(new_files_df)
        pending_df = entries_df.where(F.col("size").isNull()).select(
            F.concat("object_name", F.lit("/")).alias("parent")
        )
    return uri, files_df


def _with_feed(objects_df: DataFrame) -> DataFrame:
    top_folder = F.substring_index("object_name", "/", 1)
    return objects_df.withColumn(
        "feed", F.when(top_folder.isin(*FEED_NAMES), top_folder)
    )


def _get_part_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(PART_BYTES_SETTING, str(DEFAULT_PART_BYTES)))


def read_parts(uri: str, files_df: DataFrame) -> DataFrame:
    """Read the raw bytes of the listed files into ``content``, one row per part, numbered by ``part_no``.

    Each file is read once, sequentially, and its last part has the ``sha256`` of the whole file. A part contains
    complete lines starting at ``first_line_no``, unless ``is_piece`` is set: if no newline occurs within the
    size limit, the lines span several parts with the same ``first_line_no``.
    """
    part_bytes = _get_part_bytes(files_df.sparkSession)

    def split_file(folder: Folder, object_name: str, **_) -> Iterator[dict]:
        digest = hashlib.sha256()
        first_line_no = 1
        newline_count = 0
        starts_mid_line = False
        with folder.open(object_name) as stream:
            for part_no in count():
                content = stream.read(part_bytes) + stream.readline(part_bytes)
                digest.update(content)
                is_last = not stream.peek(1)
                ends_mid_line = not is_last and not content.endswith(b"\n")
                position = {
                    "part_no": part_no,
                    "first_line_no": first_line_no,
                    "is_piece": starts_mid_line or ends_mid_line,
                }
                yield position | {
                    "content": content,
                    "sha256": digest.hexdigest() if is_last else None,
                }
                if is_last:
                    return
                newline_count, starts_mid_line = (
                    newline_count + content.count(b"\n"),
                    ends_mid_line,
                )
                first_line_no = first_line_no if ends_mid_line else newline_count + 1

    part_schema = "part_no bigint, first_line_no bigint, is_piece boolean, content binary, sha256 string"
    return _with_feed(
        map_on_executors(
            files_df.select("object_name", "uploaded_at"), uri, split_file, part_schema
        )
    )


def read_text(spark: SparkSession, source: str) -> DataFrame:
    """Read the files at ``source`` as chunks of complete lines: ``object_name``, ``first_line_no`` and ``content``.

    Large files are read in blocks, and a line belongs to the block it starts in. To assign line numbers, a first
    pass counts the lines in every block except the last. Compressed files are decompressed and read as one block.
    """
    part_bytes = _get_part_bytes(spark)
    block_bytes = int(spark.conf.get(BLOCK_BYTES_SETTING, str(DEFAULT_BLOCK_BYTES)))

    def read_chunks(
        folder: Folder, object_name: str, start: int, is_last: bool
    ) -> Iterator[bytes]:
        with folder.open(object_name, unpack=not start and is_last) as stream:
            remaining_bytes = math.inf if is_last else block_bytes
            if start:
                stream.seek(start - 1)
                remaining_bytes -= len(stream.readline(block_bytes + 1)) - 1
            while remaining_bytes > 0 and (
                content := stream.read(min(part_bytes, remaining_bytes - 1))
                + stream.readline()
            ):
                remaining_bytes -= len(content)
                yield content

    def count_lines(folder: Folder, **block) -> list[dict]:
        return [
            {
                "lines": sum(
                    content.count(b"\n") for content in read_chunks(folder, **block)
                )
            }
        ]

    def read_numbered_chunks(
        folder: Folder, lines_before: int, **block
    ) -> Iterator[dict]:
        for content in read_chunks(folder, **block):
            yield {"first_line_no": lines_before + 1, "content": content}
            lines_before += content.count(b"\n")

    uri, files_df = list_files(spark, source)
    last_byte = F.when(
        F.col("object_name").rlike(_COMPRESSED_NAME_PATTERN), 0
    ).otherwise(F.greatest(F.col("size") - 1, F.lit(0)))
    blocks_df = files_df.withColumn(
        "start", F.explode(F.sequence(F.lit(0), last_byte, F.lit(block_bytes)))
    )
    blocks_df = blocks_df.select(
        "object_name",
        "start",
        (F.col("start") + block_bytes > last_byte).alias("is_last"),
    )
    line_counts_df = map_on_executors(
        blocks_df.where(~F.col("is_last")), uri, count_lines, "lines bigint"
    )
    preceding_window = (
        Window.partitionBy("object_name")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = line_counts_df.unionByName(
        blocks_df.where("is_last"), allowMissingColumns=True
    )
    offsets_df = offsets_df.withColumn(
        "lines_before", F.zeroifnull(F.sum("lines").over(preceding_window))
    ).drop("lines")
    text_df = map_on_executors(
        offsets_df, uri, read_numbered_chunks, "first_line_no bigint, content binary"
    )
    return text_df.select("object_name", "first_line_no", "content")


def _relative_object_name(inbox: Location) -> Column:
    encoded_path = F.parse_url(F.col("_metadata.file_path"), F.lit("PATH"))
    # '+' is a literal character in a path, but url_decode would convert it to a space.
    path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    return F.substr(path, F.lit(len(inbox.absolute_path().rstrip("/")) + 2)).alias(
        "object_name"
    )


def read_uploads(
    spark: SparkSession, inbox: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the non-empty files that arrive in a folder, reading each once and in full, regardless of its age.

    A name that starts with ``_`` or ``.`` marks an in-progress upload, which is picked up after it is renamed.
    """
    options = {
        "recursiveFileLookup": True,
        "maxFilesPerTrigger": files_per_batch,
        **NO_MAX_FILE_AGE_OPTIONS,
    }
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    files_df = spark.readStream.load(inbox, "binaryFile", schema, **options)
    uploaded_at = F.col("modificationTime").alias("uploaded_at")
    return _with_feed(
        files_df.select(
            _relative_object_name(Location(spark, inbox)), uploaded_at, "content"
        )
    )
