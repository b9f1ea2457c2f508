"""The raw layer: copy source files byte for byte, at most once per object name.

The raw zone is a table with one row per file part. This packs millions of small deliveries into a few
Parquet files, lets tasks read a large file in parallel, and commits all of a run's copies atomically.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import Lookup
from tillhouse.sources.deliveries import read_objects, resolve_source
from tillhouse.sources.tables import Table

log = logging.getLogger(__name__)

NAME_CONFLICT_MESSAGE = "the raw zone already holds an object of this name"


def _build_landing_results(
    copied_parts: DataFrame, conflicts: DataFrame, source: str, raw_zone: Table
) -> DataFrame:
    copied_objects = copied_parts.groupBy("object_name").agg(
        F.lit("copied").alias("status"),
        F.sum(F.length("content")).alias("size_bytes"),
        F.max("sha256").alias("sha256"),
    )
    errors = conflicts.withColumns(
        {"status": F.lit("refused"), "error": F.lit(NAME_CONFLICT_MESSAGE)}
    )
    base_uris = {"source": source.rstrip("/"), "destination": raw_zone.root.uri}
    uri_columns = {
        name: F.concat(F.lit(f"{base_uri}/"), "object_name")
        for name, base_uri in base_uris.items()
    }
    return copied_objects.unionByName(errors, allowMissingColumns=True).withColumns(
        uri_columns
    )


def land_files(
    spark: SparkSession,
    source: str,
    destination: str,
    listing: DataFrame | None = None,
    strict: bool = False,
) -> DataFrame:
    """Copy the objects at ``source`` into the raw zone at ``destination``, rejecting names that already exist.

    ``listing`` lists additional objects to treat as already landed, such as those in an archived zone.
    Returns one result row per source object, with its status, source, destination and, if rejected,
    the error. The size and checksum describe the bytes that were landed.
    The results are also appended to the zone's ``receipts`` side table. With ``strict``, any name
    conflict raises ``FileExistsError`` after the writes complete.
    """
    raw_zone = Table(spark, destination)
    objects, read_parts = read_objects(spark, source)
    existing_names = (
        raw_zone.read_or_empty(read_parts(objects).schema)
        .filter(F.col("part_no") == 0)
        .select("object_name")
    )
    if listing is not None:
        existing_names = existing_names.union(listing.select("object_name"))

    # Join only the names to avoid shuffling file contents.
    conflicts = Lookup(
        objects.select("object_name").join(existing_names, "object_name", "left_semi"),
        ["object_name"],
    )
    staged_parts = raw_zone.stage(read_parts(conflicts.attach(objects, "left_anti")))
    staged_results = raw_zone.stage(
        _build_landing_results(
            staged_parts.read(),
            conflicts.rows,
            resolve_source(spark, source)[1],
            raw_zone,
        )
    )
    raw_zone.append(staged_parts)
    raw_zone.side_table("receipts").append(staged_results)

    conflict_count = conflicts.rows.count()
    if conflict_count:
        message = f"{conflict_count} objects from {source} were refused; see {raw_zone.root.uri}/_receipts"
        log.error(message)
        if strict:
            raise FileExistsError(message)
    return staged_results.read()
