"""Realign files with schema drift to the expected column order so that they load correctly.

The loads skip each file's first line and read fields by position. Without realignment, swapping two
columns loses the whole file, and omitting the header loses a row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.feeds import Feed
from tillhouse.functions.text import parse_header_names
from tillhouse.operators.joins import Lookup
from tillhouse.plans.silver import load_feed
from tillhouse.sources.deliveries import data_lines, get_lineage_columns, read_lines


def _reorder_fields(line: Column, positions: Column) -> Column:
    """Rebuild the line from the fields at the 1-based ``positions``. Out-of-range positions are omitted."""
    fields = F.split(line, ",")
    return F.array_join(
        F.transform(positions, lambda position: F.get(fields, position - 1)), ","
    )


def align_fields_by_header(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return the data lines, reordered to the feed's field order if the file's header lists every field.

    A first line that contains none of the field names is treated as data and given line number 0.
    """
    file_col, line_no_col = get_lineage_columns(lines)
    positions = F.array(
        *[F.array_position("names", field).cast("int") for field in feed.fields]
    )
    first_lines = lines.filter(F.col(line_no_col) == 1).withColumn(
        "names", parse_header_names("line")
    )
    headers = first_lines.withColumn("positions", positions)

    is_expected_order = F.col("positions") == F.sequence(
        F.lit(1), F.lit(len(feed.fields))
    )
    layouts = Lookup(
        headers.filter((F.array_min("positions") > 0) & ~is_expected_order).select(
            file_col, "positions"
        ),
        [file_col],
    )
    aligned_lines = layouts.attach(data_lines(lines)).select(
        file_col,
        line_no_col,
        F.coalesce(_reorder_fields(F.col("line"), F.col("positions")), "line").alias(
            "line"
        ),
    )
    headerless_first_lines = headers.filter(F.array_max("positions") == 0).select(
        file_col, F.lit(0).alias(line_no_col), "line"
    )
    return aligned_lines.unionByName(headerless_first_lines)


def load_by_header(
    spark: SparkSession, source: str, target: str, feed: Feed, strict: bool = False
) -> DataFrame:
    """Run the standard feed load into ``target`` after applying :func:`align_fields_by_header`."""
    return load_feed(
        align_fields_by_header(read_lines(spark, source), feed), feed, target, strict
    )
