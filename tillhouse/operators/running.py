"""Running sums and maxima for keys with too many rows to sort in one task.

Rows are globally sorted and split into blocks of bounded size, so skew in time or value has no
effect. Each block is its own window partition, and the aggregate of the preceding blocks is
carried in as an extra first row.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.functions.text import as_column
from tillhouse.operators.dedup import Columns
from tillhouse.operators.joins import Lookup
from tillhouse.operators.skew import get_hot_key_threshold
from tillhouse.sources.scratch import materialize


@dataclass(frozen=True, eq=False)
class RunningAggregate:
    """A running aggregate of ``value`` whose frame ends at the current (``'row'``) or ``'previous'`` row.

    Over an empty frame, the sum is 0 and the maximum is null.
    """

    kind: Literal["sum", "max"]
    value: Column | str
    through: Literal["row", "previous"] = "row"

    def aggregate(self, column: str) -> Column:
        return F.sum(column) if self.kind == "sum" else F.max(column)

    def along(self, column: str, window: WindowSpec) -> Column:
        frame = window.rowsBetween(
            Window.unboundedPreceding, 0 if self.through == "row" else -1
        )
        running = self.aggregate(column).over(frame)
        return F.zeroifnull(running) if self.kind == "sum" else running


def _assign_blocks(df: DataFrame, order: Columns) -> DataFrame:
    """Add ``_position`` and ``_block`` in sort order. Positions are materialized to stay stable across retries."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed = materialize(
        sorted_df.withColumn("_position", F.monotonically_increasing_id())
    )
    return indexed.withColumn(
        "_block", F.expr(f"_position div {4 * get_hot_key_threshold(df.sparkSession)}")
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Columns,
    measures: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add one running aggregate column per measure, partitioned by ``keys`` and sorted by ``order``."""
    values = {name: as_column(measure.value) for name, measure in measures.items()}
    df = _assign_blocks(df, [*keys, *order]).withColumns(values)

    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = (
        df.groupBy(*keys, "_block")
        .agg(
            *[measure.aggregate(name).alias(name) for name, measure in measures.items()]
        )
        .withColumns(
            {
                name: measure.aggregate(name).over(preceding_blocks)
                for name, measure in measures.items()
            }
        )
    )

    block_window = Window.partitionBy("_block", *keys).orderBy(
        F.asc_nulls_first("_position")
    )
    return (
        df.unionByName(prefix_aggregates, allowMissingColumns=True)
        .withColumns(
            {
                name: measure.along(name, block_window)
                for name, measure in measures.items()
            }
        )
        .filter(F.col("_position").isNotNull())
        .drop("_position", "_block")
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute nearest-rank quantiles per key: for each named probability q, the value at rank ceil(q * n) of n.

    Duplicate values are counted before the shuffle, so the running sum only processes their counts.
    """
    counts = df.groupBy(*keys, value_col).count()
    cumulative = with_running_aggregates(
        counts, keys, [value_col], {"_reached": RunningAggregate("sum", "count")}
    )
    group_sizes = Lookup(df.groupBy(*keys).agg(F.count("*").alias("_size")), keys)
    quantiles = [
        F.min(
            F.when(F.col("_reached") >= F.col("_size") * probability, F.col(value_col))
        ).alias(name)
        for name, probability in probabilities.items()
    ]
    return group_sizes.attach(cumulative).groupBy(*keys).agg(*quantiles)
