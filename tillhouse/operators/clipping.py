"""Exact sigma clipping in a few Spark jobs, regardless of the number of clipping iterations.

Each key's values are aggregated into a bounded number of narrow log-scale blocks, and all iterations
run on the resulting histogram. If every clipping bound falls between two bins, the result is identical
to clipping the raw values. Otherwise the blocks at the bounds are expanded to one bin per distinct value
and the iterations are rerun. Low-cardinality keys have all of their blocks expanded from the start.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import log_bucket
from tillhouse.operators.joins import Lookup
from tillhouse.operators.skew import get_hot_key_threshold
from tillhouse.session import ship_to_executors
from tillhouse.sources.scratch import materialize

_CELLS_PER_UNIT = 1024

# Relative tolerance so that a value exactly at the limit is kept despite floating-point error.
_TIE_MARGIN = 1e-12

ship_to_executors(__name__)


def _clip_cells(bins: pa.Table, num_stddevs: float) -> dict[str, object]:
    """Clip one key's histogram until convergence. ``unsure`` lists the blocks to expand for an exact result."""
    bins = bins.sort_by("low")
    block, counts, low, high, bin_mean, bin_variance = (
        bins[name].to_numpy()
        for name in ("block", "rows", "low", "high", "centre", "spread")
    )
    is_inlier = np.ones(len(bins), dtype=bool)
    spans_bound = np.zeros(len(bins), dtype=bool)
    while True:
        origin = low[is_inlier][0]
        mean = np.average(bin_mean[is_inlier] - origin, weights=counts[is_inlier])
        variance = np.average(
            (bin_mean[is_inlier] - origin - mean) ** 2 + bin_variance[is_inlier],
            weights=counts[is_inlier],
        )
        limit = num_stddevs * np.sqrt(variance) * (1 + _TIE_MARGIN)
        for bound in (mean - limit, mean + limit):
            spans_bound |= (
                is_inlier
                & (low < high)
                & (low - origin <= bound)
                & (bound <= high - origin)
            )
        is_outlier = is_inlier & (np.abs(bin_mean - origin - mean) > limit)
        if not is_outlier.any():
            break
        is_inlier &= ~is_outlier
    # The exact bounds are close to these estimates, so expanding adjacent blocks too usually saves a pass.
    blocks_to_expand = np.unique(block[spans_bound, None] + np.arange(-2, 3))
    stats = {"mean": origin + mean, "low": origin, "high": high[is_inlier][-1]}
    return {
        "rows": counts.sum(),
        "kept": counts[is_inlier].sum(),
        **stats,
        "unsure": blocks_to_expand,
    }


def _summarize_blocks(counts: DataFrame, key: str, is_expanded: Column) -> DataFrame:
    """Compute count, min, max, mean and variance per block, or per distinct value in expanded blocks."""
    value, count = F.col("value"), F.col("count")
    # Shift values by the block's start to avoid catastrophic cancellation in the variance.
    start = F.sinh(F.col("block") / _CELLS_PER_UNIT)
    mean_offset = F.sum(count * (value - start)) / F.sum(count)
    mean_square = F.sum(count * (value - start) ** 2) / F.sum(count)
    is_constant = F.min(value) == F.max(value)
    return counts.groupBy(key, "block", F.when(is_expanded, value).alias("cell")).agg(
        F.sum(count).alias("rows"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        F.when(is_constant, F.min(value))
        .otherwise(start + mean_offset)
        .alias("centre"),
        F.when(is_constant, 0.0)
        .otherwise(F.greatest(mean_square - mean_offset**2, F.lit(0.0)))
        .alias("spread"),
    )


def sigma_clip(
    df: DataFrame, key: str, value_col: str, num_stddevs: float = 3
) -> DataFrame:
    """Per key, drop values more than ``num_stddevs`` standard deviations from the mean, repeating until convergence.

    Returns each key's input count (``rows``), inlier count (``kept``) and inlier ``mean``, ``low`` and ``high``.
    """
    if num_stddevs < 1:
        raise ValueError(
            "with less than one standard deviation, clipping could drop every value"
        )
    schema = (
        f"{key} {df.schema[key].dataType.simpleString()}, "
        "rows bigint, kept bigint, mean double, low double, high double, unsure array<bigint>"
    )
    value_counts = df.groupBy(key, F.col(value_col).alias("value")).count()
    counts = materialize(
        value_counts.withColumn("block", log_bucket("value", _CELLS_PER_UNIT))
    )

    def clip_group(bins: pa.Table) -> pa.Table:
        return pa.Table.from_pylist([_clip_cells(bins, num_stddevs)]).add_column(
            0, key, bins[key][:1]
        )

    def run_pass(pending: DataFrame, is_expanded: Column) -> DataFrame:
        return (
            _summarize_blocks(pending, key, is_expanded)
            .groupBy(key)
            .applyInArrow(clip_group, schema)
        )

    is_exact = F.size("unsure") == 0
    with_cardinality = Lookup(
        counts.groupBy(key).agg(F.count("*").alias("values")), [key]
    ).attach(counts)
    initial_results = run_pass(
        with_cardinality, F.col("values") < get_hot_key_threshold(df.sparkSession)
    )
    results = materialize(initial_results.withColumn("opened", F.col("unsure")))
    exact_results = results.filter(is_exact)
    while not results.filter(~is_exact).isEmpty():
        expanded = Lookup(results.filter(~is_exact).select(key, "opened"), [key])
        refined = expanded.attach(
            run_pass(
                expanded.attach(counts, "inner"),
                F.array_contains("opened", F.col("block")),
            )
        )
        results = materialize(
            refined.withColumn("opened", F.array_union("opened", "unsure"))
        )
        exact_results = exact_results.unionByName(results.filter(is_exact))
    return exact_results.drop("unsure", "opened")
