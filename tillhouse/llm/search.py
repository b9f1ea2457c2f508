"""Exact top-k maximum inner product search over integer vectors.

Queries and data are partitioned into blocks of bounded size, and every query block is paired with every data
block. For each pair, a task builds a cover tree on both sides and runs a dual-tree search. It emits k candidates
per query, which are then reduced to the global top k. The speedup from the trees depends on how clustered the
vectors are; the result does not.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import as_column
from tillhouse.llm.cover_tree import NO_SCORE, CoverTree, DualTreeSearch
from tillhouse.operators.columns import with_non_null_column
from tillhouse.operators.dedup import keep_first, top_per_key
from tillhouse.session import shuffle_partitions
from tillhouse.sources.scratch import materialize

# Squared norms below this limit guarantee that inner products fit in a long.
_MAX_SQUARED_NORM = 9.2e18

_HITS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)


def quantize(vector: Column | str, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``, or to null if it is null, non-finite or would overflow a long."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(as_column(vector), quantize_component)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    with_ids = df.select(F.col("vec_id").cast("long"), "vector").filter(
        F.col("vec_id").isNotNull()
    )
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    non_null_vectors = with_non_null_column(
        with_ids, "vector", F.col("vector").cast("array<long>")
    )
    return non_null_vectors.filter(squared_norm < _MAX_SQUARED_NORM)


def _assign_blocks(
    df: DataFrame, block_col: str, block_rows: int
) -> tuple[DataFrame, int]:
    """Distribute rows, including duplicates, evenly across blocks. Row ids are materialized to be stable on retry."""
    with_row_ids = materialize(
        df.withColumn(block_col, F.monotonically_increasing_id())
    )
    num_blocks = max(1, math.ceil(with_row_ids.count() / block_rows))
    return (
        with_row_ids.withColumn(
            block_col, F.pmod(F.hash(block_col), F.lit(num_blocks))
        ),
        num_blocks,
    )


def _build_tree(block: pa.Table, num_dims: int) -> tuple[CoverTree, np.ndarray]:
    vectors = block["vector"].combine_chunks()
    matrix = np.zeros((len(vectors), num_dims), np.int64)
    matrix[np.arange(num_dims) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten()
    )
    return CoverTree(matrix), block["vec_id"].to_numpy()


def find_top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    query_block_rows: int = 4096,
    data_block_rows: int = 8192,
) -> DataFrame:
    """Return the top ``k`` rows of ``data`` per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Ties go to the smaller id.
    A query never matches rows with its own id, and returns all other rows if there are fewer than ``k``.

    Rows are skipped if the id, the vector or any component is null, or if the vector is large enough to overflow a
    score. Shorter and empty vectors are zero-padded. Duplicate data rows are ranked separately, while queries are
    deduplicated by id, keeping the vector that sorts first. Empty input gives empty output.
    """
    query_df = keep_first(_filter_valid_vectors(queries), ["vec_id"], ["vector"])
    query_df, num_query_blocks = _assign_blocks(
        query_df, "query_block", query_block_rows
    )
    data_df, num_data_blocks = _assign_blocks(
        _filter_valid_vectors(data), "data_block", data_block_rows
    )

    def search_block_pair(query_block: pa.Table, data_block: pa.Table) -> pa.Table:
        if not query_block.num_rows or not data_block.num_rows:
            return _HITS_SCHEMA.empty_table()
        sizes = [
            block["vector"].combine_chunks().value_lengths().to_numpy()
            for block in (query_block, data_block)
        ]
        num_dims = np.concatenate(sizes).max()
        result = DualTreeSearch(
            *_build_tree(query_block, num_dims), *_build_tree(data_block, num_dims), k
        )
        is_hit = result.scores != NO_SCORE
        query_ids = np.repeat(query_block["vec_id"].to_numpy(), is_hit.sum(axis=1))
        return pa.table(
            [query_ids, result.ids[is_hit], result.scores[is_hit]], schema=_HITS_SCHEMA
        )

    def replicate(df: DataFrame, other_block_col: str, num_blocks: int):
        """Replicate rows for each block on the other side and group them by block pair.

        The explicit partition count prevents coalescing, since these tasks are small but compute-heavy.
        """
        replicated = df.withColumn(
            other_block_col, F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
        )
        block_cols = ["query_block", "data_block"]
        return replicated.repartition(
            shuffle_partitions(df.sparkSession), *block_cols
        ).groupBy(*block_cols)

    block_pairs = replicate(query_df, "data_block", num_data_blocks).cogroup(
        replicate(data_df, "query_block", num_query_blocks)
    )
    hits = block_pairs.applyInArrow(
        search_block_pair, "query_id long, vec_id long, score long"
    )
    top_hits = top_per_key(hits, ["query_id"], [F.desc("score"), "vec_id"], k, "rank")
    return top_hits.select("query_id", "rank", "vec_id", "score")
