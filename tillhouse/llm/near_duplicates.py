"""Cluster near-duplicate documents using BagMinHash and locality-sensitive hashing (LSH).

Two texts share an edge if the weighted Jaccard similarity of their shingle bags meets a threshold, and each
connected component is a cluster. Exact duplicates are collapsed into one node up front. Signatures are split
into bands, and nodes that match on a band share a bucket. Every edge is verified against the full texts.

A bucket can hold a large fraction of the corpus, so its pairs are never fully enumerated:

1. In a hot (``crowded``) bucket, a node's overlap with any other is bounded by excluding the shingles that
   no other hot-bucket node has. This prunes nodes that share only boilerplate.
2. Each node is verified against one of its buckets' leaders, which connects most near-duplicate groups.
3. Buckets that still span multiple clusters are split into tiles (block pairs). A tile compares only nodes
   from different clusters and verifies the pairs that pass both the overlap bound and the signature prefilter.

Pairs are verified in batches over a bounded set of nodes. Each text is shuffled once per batch rather than
once per pair, and each batch emits only the edges needed to connect its nodes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.bag_minhash import (
    build_shingle_bags,
    compute_signatures,
    weighted_jaccard,
)
from tillhouse.llm.rows import (
    join_on_digest,
    digest,
    packed,
    text_or_empty,
    unpack_columns,
)
from tillhouse.operators.components import connected_components, find_component_roots
from tillhouse.operators.dedup import keep_first
from tillhouse.operators.joins import Lookup, join_salted
from tillhouse.sources.scratch import materialize

# Probability that the signature prefilter rejects a pair exactly at the similarity threshold.
_PREFILTER_MISS_RATE = 1e-6

# When sizing tiles, a long text counts as one node per this many shingles.
_SHINGLES_PER_NODE = 512

# A batch of candidate pairs: ``ones`` and ``others`` are indices into ``nodes``.
_BATCH_SCHEMA = pa.schema(
    {
        "nodes": pa.list_(pa.int64()),
        "ones": pa.list_(pa.int32()),
        "others": pa.list_(pa.int32()),
    }
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the default bands, the false negative rate is 4e-6 at the threshold and below 1e-8 at a similarity
    of 0.85. ``crowded_nodes`` and ``tile_nodes`` affect performance only.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_registers: int = 5
    crowded_nodes: int = 16
    tile_nodes: int = 256

    @property
    def registers(self) -> int:
        return self.bands * self.band_registers

    def least_agreement(self) -> int:
        """Return the minimum number of matching registers a pair needs to qualify for verification."""
        n, p = self.registers, self.threshold
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1))
        return sum(cdf <= _PREFILTER_MISS_RATE for cdf in accumulate(pmf))


def _load() -> Column:
    return F.ceil(F.col("mass") / _SHINGLES_PER_NODE)


def _build_nodes(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build one ``node`` per distinct text, with ``digest``, ``mass``, ``signature``, ``first_id`` and ``copies``."""

    def compute_sketches(texts: pa.Array) -> pa.Array:
        bags = build_shingle_bags(texts, config.shingle_words)
        signatures = pa.array(
            [row.tobytes() for row in compute_signatures(bags, config.registers)],
            pa.binary(),
        )
        return arrays.make_struct_array(mass=bags.masses(), signature=signatures)

    with_sketches = documents.withColumn(
        "sketch",
        arrays.make_text_udf(compute_sketches, "mass long, signature binary")("text"),
    )
    distinct_texts = with_sketches.groupBy(
        "digest", "sketch.mass", "sketch.signature"
    ).agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    return materialize(
        distinct_texts.withColumn("node", F.monotonically_increasing_id())
    )


def _find_shared_buckets(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``bucket``, ``node``, ``mass`` and ``crowded`` for all buckets with at least two nodes.

    The bucket ID modulo the number of bands gives the band index.
    """
    band_bytes = 2 * config.band_registers
    banded = nodes.filter(F.col("mass") > 0).withColumn(
        "band", F.explode(F.lit(list(range(config.bands))))
    )
    band_hash = F.shiftrightunsigned(
        F.xxhash64(
            F.substring("signature", F.col("band") * band_bytes + 1, band_bytes)
        ),
        2,
    )
    members = banded.select(
        (band_hash - band_hash % config.bands + F.col("band")).alias("bucket"),
        "node",
        "mass",
    )
    bucket_sizes = members.groupBy("bucket").count().filter(F.col("count") > 1)
    bucket_lookup = Lookup(
        bucket_sizes.select(
            "bucket", (F.col("count") > config.crowded_nodes).alias("crowded")
        ),
        ["bucket"],
    )
    return materialize(bucket_lookup.attach(members, "inner"))


def _get_member_texts(
    members: DataFrame, nodes: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return ``node`` and ``text`` for each bucket member, with ``crowded`` set if any of its buckets is hot."""
    member_nodes = members.groupBy("node").agg(F.max("crowded").alias("crowded"))
    member_texts = join_on_digest(
        member_nodes.join(nodes.select("node", "digest", "copies"), "node"),
        documents,
        "inner",
    )
    return materialize(
        keep_first(member_texts.select("node", "crowded", "text"), ["node"], ["node"])
    )


def _prune_by_overlap_bound(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Add ``shareable``, an upper bound on overlap within the bucket, and drop members that cannot meet the threshold."""

    def extract_shingles(texts: pa.Array) -> pa.Array:
        bags = build_shingle_bags(texts, config.shingle_words)
        entries = arrays.make_struct_array(
            shingle=bags.shingle.view(np.int64), weight=bags.weight
        )
        return arrays.make_list_array(bags.row, bags.count, entries)

    bag_col = arrays.make_text_udf(
        extract_shingles, "array<struct<shingle: long, weight: long>>"
    )("text")
    shingles = texts.filter("crowded").select("node", F.inline(bag_col))
    shingle_stats = shingles.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        F.max("node").alias("node"),
        F.max("weight").alias("weight"),
    )
    unique_weight_lookup = Lookup(
        shingle_stats.filter(F.col("holders") == 1)
        .groupBy("node")
        .agg(F.sum("weight").alias("own")),
        ["node"],
    )
    max_overlap = F.col("mass") - F.zeroifnull(F.when(F.col("crowded"), F.col("own")))
    with_bounds = unique_weight_lookup.attach(members, is_hot=F.lit(False)).select(
        "bucket", "node", "mass", max_overlap.alias("shareable")
    )
    return materialize(
        with_bounds.filter(F.col("shareable") / F.col("mass") >= config.threshold)
    )


def _build_leader_batches(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Pair each node with its most frequent bucket leader. A leader has its bucket's highest ``shareable / mass``."""
    leader_priority = F.struct(F.col("shareable") / F.col("mass"), "node")
    leader_lookup = Lookup(
        members.groupBy("bucket").agg(F.max(leader_priority)["node"].alias("leader")),
        ["bucket"],
    )
    non_leaders = leader_lookup.attach(members, "inner").filter(
        F.col("node") != F.col("leader")
    )
    followers = keep_first(
        non_leaders.groupBy("node", "mass", "leader").count(),
        ["node"],
        [F.desc("count"), "leader"],
    )
    with_capacity = followers.withColumn("room", F.ceil(config.tile_nodes / _load()))
    batches = with_capacity.groupBy("leader", "room", F.expr("node div room")).agg(
        F.collect_list("node").alias("followers")
    )
    return batches.select(
        F.array_prepend("followers", F.col("leader")).alias("nodes"),
        F.array_repeat(F.lit(0), F.size("followers")).alias("ones"),
        F.sequence(F.lit(1), F.size("followers")).alias("others"),
    )


def _build_block_pairs(
    members: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Split multi-cluster buckets into blocks of members and return one row per block pair (``near``, ``far``).

    A bucket's largest cluster gets dedicated blocks, which are paired with the other blocks but not with each
    other. Each of the other blocks is also paired with itself, represented by an empty ``far``.
    """

    def count_blocks(node_count: Column, load: Column) -> Column:
        return F.least(node_count, F.ceil(load / config.tile_nodes))

    cluster_stats = members.groupBy("bucket", "component").agg(
        F.count("*").alias("count"), F.sum(_load()).alias("load")
    )
    largest = F.max(F.struct("count", "load", "component"))
    block_counts = cluster_stats.groupBy("bucket").agg(
        largest["component"].alias("largest"),
        count_blocks(
            F.sum("count") - largest["count"], F.sum("load") - largest["load"]
        ).alias("loose"),
        count_blocks(largest["count"], largest["load"]).alias("settled"),
    )
    multi_cluster_buckets = block_counts.filter(F.col("loose") > 0)
    candidates = (
        Lookup(multi_cluster_buckets, ["bucket"])
        .attach(members, "inner")
        .join(nodes.select("node", "signature"), "node")
    )

    in_largest = F.col("component") == F.col("largest")
    num_other_blocks = F.col("loose")
    node_hash = F.xxhash64("node")
    block_id = F.when(
        in_largest, num_other_blocks + F.pmod(node_hash, "settled")
    ).otherwise(F.pmod(node_hash, num_other_blocks))
    num_partners = F.when(in_largest, num_other_blocks).otherwise(
        num_other_blocks + F.col("settled")
    )
    replicated = candidates.withColumns(
        {
            "block": block_id,
            "partner": F.explode(F.sequence(F.lit(0), num_partners - 1)),
        }
    )
    member = F.struct("node", "component", "mass", "shareable", "signature")
    is_left = F.col("block") <= F.col("partner")
    tiles = replicated.groupBy(
        "bucket", F.least("block", "partner"), F.greatest("block", "partner")
    ).agg(
        F.collect_list(F.when(is_left, member)).alias("near"),
        F.collect_list(F.when(~is_left, member)).alias("far"),
    )
    return tiles.select((F.col("bucket") % config.bands).alias("band"), "near", "far")


def _build_cross_cluster_batches(
    tiles: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Batch each tile's cross-cluster candidate pairs, emitting a pair only for its first matching band."""
    min_matching_registers = config.least_agreement()

    def unpack_block(block: pa.StructArray) -> list[np.ndarray]:
        *numeric_fields, signatures = block.flatten()
        registers = (
            arrays.flatten_bytes(signatures)[0].view(np.uint16).reshape(len(block), -1)
        )
        return [*(field.to_numpy() for field in numeric_fields), registers]

    def find_candidates(
        band: int, left: pa.StructArray, right: pa.StructArray
    ) -> dict[str, np.ndarray]:
        node, component, mass, max_overlap, signature = unpack_block(
            pa.concat_arrays([left, right])
        )
        a, b = np.nonzero(component[: len(left), None] != component)
        overlap_bound = np.minimum(max_overlap[a], max_overlap[b])
        can_meet_threshold = (
            overlap_bound / (mass[a] + mass[b] - overlap_bound) >= config.threshold
        )
        is_eligible = can_meet_threshold & (b >= len(left) if len(right) else a < b)
        a, b = a[is_eligible], b[is_eligible]
        is_equal = signature[a] == signature[b]
        first_band = (
            is_equal.reshape(-1, config.bands, config.band_registers)
            .all(axis=2)
            .argmax(axis=1)
        )
        is_candidate = (first_band == band) & (
            is_equal.sum(axis=1) >= min_matching_registers
        )
        node_indices, endpoints = np.unique(
            [a[is_candidate], b[is_candidate]], return_inverse=True
        )
        return dict(
            zip(
                _BATCH_SCHEMA.names,
                [node[node_indices], *endpoints.reshape(2, -1).astype(np.int32)],
            )
        )

    def generate_candidate_batches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            candidates = (
                find_candidates(band.as_py(), left.values, right.values)
                for band, left, right in zip(*record_batch.columns)
            )
            batches = (batch for batch in candidates if len(batch["nodes"]))
            while output_rows := list(islice(batches, 64)):
                yield pa.RecordBatch.from_pylist(output_rows, _BATCH_SCHEMA)

    return tiles.mapInArrow(
        generate_candidate_batches,
        "nodes array<long>, ones array<int>, others array<int>",
    )


def _find_components(
    texts: pa.Array,
    left_indices: np.ndarray,
    right_indices: np.ndarray,
    config: SimilarityConfig,
) -> np.ndarray:
    """Return the lowest index each text is connected to by verified pairs. Already connected pairs are skipped."""
    bags = build_shingle_bags(texts, config.shingle_words)
    roots = np.arange(len(texts))
    bag_sizes = np.bincount(bags.row)
    for batch in arrays.batch_by_size(
        bag_sizes[left_indices] + bag_sizes[right_indices], 1 << 16
    ):
        is_disconnected = roots[left_indices[batch]] != roots[right_indices[batch]]
        a = left_indices[batch][is_disconnected]
        b = right_indices[batch][is_disconnected]
        is_match = weighted_jaccard(bags.take(a), bags.take(b)) >= config.threshold
        roots = find_component_roots(
            roots[a[is_match]], roots[b[is_match]], len(texts)
        )[roots]
    return roots


def _verify_candidates(
    batches: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges (``a``, ``b``) that form the same components as the candidate pairs meeting the threshold."""

    def build_edges(
        nodes: pa.Array,
        left_indices: pa.Array,
        right_indices: pa.Array,
        texts: pa.Array,
    ) -> np.ndarray:
        node_ids = nodes.to_numpy()
        return np.array(
            [
                node_ids,
                node_ids[
                    _find_components(
                        texts, left_indices.to_numpy(), right_indices.to_numpy(), config
                    )
                ],
            ]
        )

    def verify_batches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            a, b = np.hstack(
                [
                    build_edges(*(field.values for field in batch))
                    for batch in zip(*record_batch.columns)
                ]
            )
            yield pa.record_batch({"a": a[a != b], "b": b[a != b]})

    batches = materialize(batches.withColumn("batch", F.monotonically_increasing_id()))
    batch_nodes = batches.select("batch", F.posexplode("nodes").alias("place", "node"))
    ordered_texts = F.sort_array(F.collect_list(F.struct("place", "text")))["text"]
    batch_texts = (
        join_salted(batch_nodes, texts.hint("merge"), ["node"])
        .groupBy("batch")
        .agg(ordered_texts.alias("texts"))
    )
    batches_with_texts = batch_texts.join(batches.hint("merge"), "batch").select(
        *_BATCH_SCHEMA.names, "texts"
    )
    return batches_with_texts.mapInArrow(verify_batches, "a long, b long")


def _compute_clusters(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``digest``, ``copies``, ``class_id``, ``class_size`` and ``leads`` for each text in a multi-row cluster."""
    with_digests = documents.select(
        "doc_id", digest(text_or_empty()).alias("digest"), "text"
    )
    nodes = _build_nodes(with_digests, config)
    members = _find_shared_buckets(nodes, config)
    texts = _get_member_texts(members, nodes, with_digests)
    members = _prune_by_overlap_bound(members, texts, config)
    leader_edges = _verify_candidates(
        _build_leader_batches(members, config), texts, config
    )
    members = materialize(connected_components(members, "node", leader_edges))
    cross_cluster_edges = _verify_candidates(
        _build_cross_cluster_batches(
            _build_block_pairs(members, nodes, config), config
        ),
        texts,
        config,
    )

    edges = members.select("node", "component").union(cross_cluster_edges)
    nodes = connected_components(nodes.drop("signature"), "node", edges)
    representative = F.min(F.struct(F.col("first_id").isNull(), "first_id", "digest"))
    clusters = nodes.groupBy("component").agg(
        representative.alias("first"), F.sum("copies").alias("class_size")
    )
    clustered_nodes = Lookup(
        clusters.filter(F.col("class_size") > 1), ["component"]
    ).attach(nodes, "inner")
    is_representative = (F.col("digest") == F.col("first.digest")).alias("leads")
    return clustered_nodes.select(
        "digest",
        "copies",
        F.col("first.first_id").alias("class_id"),
        "class_size",
        is_representative,
    )


def _attach_clusters(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    packed_docs = packed(documents, doc_id="doc_id", digest=digest(text_or_empty()))
    return join_on_digest(_compute_clusters(documents, config), packed_docs)


def find_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster by ``text`` similarity, adding ``class_id`` (the cluster's smallest ``doc_id``) and ``class_size``.

    Null texts are treated as empty. Texts with no words match only exact duplicates. Long texts are hashed and
    verified in full. Duplicate rows share a cluster and are all returned. IDs need not be unique; ``class_id``
    is null only if every ID in the cluster is null. Empty input gives an empty result. Existing columns with
    the output names are overwritten.
    """
    cluster_cols = {
        "class_id": F.coalesce("class_id", "doc_id"),
        "class_size": F.coalesce("class_size", F.lit(1)),
    }
    return unpack_columns(
        _attach_clusters(documents, config).withColumns(cluster_cols), *cluster_cols
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row with the smallest ID per :func:`find_near_duplicates` cluster, preserving all columns."""
    clustered = _attach_clusters(documents, config)
    clustered = clustered.filter(
        F.col("leads").isNull()
        | (F.col("leads") & F.col("doc_id").eqNullSafe(F.col("class_id")))
    )
    # Only rows with duplicate text can still tie on ID, so only those need deduplicating.
    has_duplicates = F.coalesce(F.col("copies") > 1, F.lit(False))
    deduplicated = keep_first(
        clustered.filter(has_duplicates), ["digest"], [F.col("row").cast("string")]
    )
    return unpack_columns(clustered.filter(~has_duplicates).union(deduplicated))
