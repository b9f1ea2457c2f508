"""Connected components by iterative graph contraction.

Each pass ranks the nodes by a hash with a new seed. Every task computes local components over its own
edges in bounded chunks, and each node is mapped to the lowest-ranked node it is connected to in any chunk.
That node ranks no higher than its lowest neighbour, which is enough to shrink any graph by a constant factor
on average, including long chains (Boegeholz, Brand and Todor, "In-database connected component analysis",
2020). Few passes are therefore needed, and the first dominates the cost. The edges of a high-degree node
are never shuffled to a single task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import Lookup
from tillhouse.session import ship_to_executors
from tillhouse.sources.scratch import materialize

ship_to_executors(__name__)


def _rebatch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Regroup batches into chunks of ``size`` rows; the last may be smaller."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        pending.append(batch)
        while sum(map(len, pending)) > size:
            combined = pa.concat_batches(pending)
            pending = [combined.slice(size)]
            yield combined.slice(0, size)
    if pending:
        yield pa.concat_batches(pending)


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node index in each node's component, given the edges between ``src`` and ``dst``."""
    roots = np.arange(num_nodes)
    while not np.array_equal(roots[src], roots[dst]):
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots


def _contract_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Map each node in a chunk to the rank and id of the lowest-ranked node in its local component."""
    endpoints = pa.concat_arrays([edges["a"], edges["b"]]).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), dtype=np.int64)
    ranks[codes] = np.concatenate([edges["rank_a"], edges["rank_b"]])
    rank_order = np.argsort(ranks)
    nodes = endpoints.dictionary.take(rank_order)
    node_indices = np.argsort(rank_order)
    roots = find_component_roots(*np.split(node_indices[codes], 2), len(nodes))
    return pa.record_batch(
        {"node": nodes, "rank": ranks[rank_order][roots], "lowest": nodes.take(roots)}
    )


def _build_node_mapping(edges: DataFrame, seed: int, chunk_size: int) -> Lookup:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(_contract_edges, _rebatch(batches, chunk_size))

    node_type = edges.schema["a"].dataType.simpleString()
    ranked = edges.withColumns(
        {f"rank_{endpoint}": F.xxhash64(F.lit(seed), endpoint) for endpoint in "ab"}
    )
    roots = ranked.mapInArrow(
        contract_partition, f"node {node_type}, rank bigint, lowest {node_type}"
    )
    return Lookup(
        roots.groupBy("node").agg(
            F.min(F.struct("rank", "lowest"))["lowest"].alias("component")
        ),
        ["node"],
    )


def _apply_node_mapping(df: DataFrame, column: str, mapping: Lookup) -> DataFrame:
    joined = mapping.attach(df, node=column, component="_replacement")
    return joined.withColumn(column, F.coalesce("_replacement", column)).drop(
        "_replacement"
    )


def connected_components(
    nodes: DataFrame, node_col: str, edges: DataFrame, chunk_size: int = 500_000
) -> DataFrame:
    """Add a ``component`` column to ``nodes``, holding the id of the component's representative node.

    ``edges`` has two columns of node ids. Edge direction, duplicate edges and self-loops are ignored.
    """
    is_not_self_loop = F.col("a") != F.col("b")
    edges = materialize(edges.toDF("a", "b").filter(is_not_self_loop).distinct())
    mappings: list[Lookup] = []
    while not edges.isEmpty():
        mappings.append(_build_node_mapping(edges, len(mappings), chunk_size))
        edges = materialize(
            _apply_node_mapping(
                _apply_node_mapping(edges, "a", mappings[-1]), "b", mappings[-1]
            )
            .filter(is_not_self_loop)
            .distinct()
        )
    if not mappings:
        return nodes.withColumn("component", F.col(node_col))

    # Compose the mappings in reverse order, so each join is only as large as that pass's mapping.
    final_mapping = mappings.pop()
    while mappings:
        final_mapping = Lookup(
            _apply_node_mapping(mappings.pop().rows, "component", final_mapping),
            ["node"],
        )
    labelled = final_mapping.attach(nodes, is_hot=F.lit(False), node=node_col)
    return labelled.withColumn("component", F.coalesce("component", node_col))
