"""Mirror a folder of files and verify the copies by checksum."""

import hashlib
from typing import BinaryIO
from uuid import uuid4

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.session import ship_to_executors
from tillhouse.sources.folders import Folder, list_files, map_on_executors
from tillhouse.sources.scratch import materialize
from tillhouse.sources.storage import FreshFolder, Location

ship_to_executors(__name__)


def _checksum(
    folder: Folder, name: str, output_stream: BinaryIO | None = None
) -> tuple[int, str]:
    """Return a file's size and SHA-256, reading it in 1 MiB chunks and optionally copying it to ``output_stream``."""
    size, digest = 0, hashlib.sha256()
    with folder.open(name) as input_stream:
        while chunk := input_stream.read(1 << 20):
            size += len(chunk)
            digest.update(chunk)
            if output_stream is not None:
                output_stream.write(chunk)
    return size, digest.hexdigest()


def mirror_files(spark: SparkSession, source: str, mirror: str) -> DataFrame:
    """Copy the files in ``source`` that are missing from ``mirror``, and verify those already present.

    Returns each file's ``object_name``, ``status`` (``copied``, ``verified`` or ``differs``), ``size_bytes``
    and ``sha256``, plus the ``mirror_sha256`` computed by reading the copy back. Nothing is overwritten. Each
    copy is written to a staging folder next to the mirror and moved into place once complete.
    """
    source_uri, source_files = list_files(spark, source)
    target = Location(spark, mirror)
    existing_files = (
        list_files(spark, mirror)[1] if target.exists() else source_files.limit(0)
    )
    mirror_uri, (parent, _, name) = target.uri, target.uri.rpartition("/")
    staging_folder = FreshFolder(spark, parent, f"_{name}.drafts")
    staging_uri = staging_folder.uri

    def mirror_file(
        source_folder: Folder, object_name: str, was_held: bool | None
    ) -> list[dict]:
        mirror_folder = Folder(mirror_uri)
        target_path = mirror_folder.path(object_name)
        staging_path = Folder(staging_uri).path(uuid4().hex)
        if was_held:
            size, checksum = _checksum(source_folder, object_name)
        else:
            with mirror_folder.files.open_output_stream(staging_path) as output_stream:
                size, checksum = _checksum(source_folder, object_name, output_stream)
            # A previous attempt of this task may have already moved the file into place.
            if (
                mirror_folder.files.get_file_info(target_path).type
                == fs.FileType.NotFound
            ):
                mirror_folder.files.create_dir(target_path.rpartition("/")[0])
                mirror_folder.files.move(staging_path, target_path)
        return [
            {
                "size_bytes": size,
                "sha256": checksum,
                "mirror_sha256": _checksum(mirror_folder, object_name)[1],
            }
        ]

    existing_files = existing_files.select("object_name", F.lit(True).alias("was_held"))
    files_to_process = source_files.select("object_name").join(
        existing_files, "object_name", "left"
    )
    results = map_on_executors(
        files_to_process,
        source_uri,
        mirror_file,
        "size_bytes bigint, sha256 string, mirror_sha256 string",
    )
    staging_folder.create()
    try:
        report = materialize(results)
    finally:
        staging_folder.remove()
    is_mismatch = F.col("sha256") != F.col("mirror_sha256")
    status = (
        F.when(is_mismatch, "differs")
        .when(F.col("was_held"), "verified")
        .otherwise("copied")
    )
    return report.select(
        "object_name", status.alias("status"), "size_bytes", "sha256", "mirror_sha256"
    )
