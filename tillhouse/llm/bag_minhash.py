"""Word shingle bags, their weighted Jaccard similarity, and BagMinHash signatures that estimate it.

Based on Ertl, "BagMinHash: minwise hashing algorithm for weighted sets", 2018. Each unit of an element's weight
is a Poisson process whose points are assigned to random registers, and each register keeps its earliest point.
The probability that two bags collide in a register then equals their weighted Jaccard similarity.

Units are not simulated individually. They are the leaves of a binary tree, where each node is a single process
with the combined rate of its leaves. A weight is covered by the nodes for units 1, 2, 3 to 4, 5 to 8 and so
on. Random bits map each point to one of its node's units, and it is accepted if that unit is within the weight.
A process stops once its time exceeds every register, so the running time scales with the number of elements
plus the signature size rather than their product.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm import arrays

# Number of hash bits that identify a shingle. The remaining bits of the 64-bit sort key hold the row index.
_SHINGLE_BITS = 50
_SHINGLE_MASK = np.uint64(2**_SHINGLE_BITS - 1)


class Bags(NamedTuple):
    """Distinct shingles and their frequencies for ``count`` texts, sorted by ``row`` and then by hash."""

    count: int
    row: np.ndarray
    shingle: np.ndarray
    weight: np.ndarray

    def masses(self) -> np.ndarray:
        return np.bincount(self.row, self.weight, self.count).astype(np.int64)

    def take(self, rows: np.ndarray) -> "Bags":
        offsets = np.searchsorted(self.row, np.arange(self.count + 1))
        sizes = np.diff(offsets)[rows]
        indices = arrays.concat_ranges(offsets[rows], sizes)
        return Bags(
            len(rows),
            np.repeat(np.arange(len(rows)), sizes),
            self.shingle[indices],
            self.weight[indices],
        )


def _pack_keys(row: np.ndarray, shingle: np.ndarray) -> np.ndarray:
    return row.astype(np.uint64) << np.uint64(_SHINGLE_BITS) | shingle


def build_shingle_bags(texts: pa.Array, shingle_size: int) -> Bags:
    """Count the word shingles in each text, after lowercasing and splitting on ASCII whitespace.

    A text with at least one word but fewer than ``shingle_size`` produces a single shingle.
    """
    if len(texts) > 2 ** (64 - _SHINGLE_BITS):
        raise ValueError("too many texts for one call")
    data, offsets = arrays.flatten_bytes(pc.utf8_lower(texts))
    starts, ends, word_offsets = arrays.find_word_bounds(
        ~arrays.WHITESPACE_MASK[data], offsets
    )
    word_hashes = arrays.mix64(arrays.RollingHash(data).of(starts, ends))
    word_counts = np.diff(word_offsets)
    shingle_counts = np.maximum(word_counts - shingle_size + 1, np.sign(word_counts))
    shingle_starts = arrays.concat_ranges(word_offsets[:-1], shingle_counts)
    row = np.repeat(np.arange(len(texts)), shingle_counts)
    shingles = arrays.mix64(
        arrays.RollingHash(word_hashes).of(
            shingle_starts, shingle_starts + np.minimum(word_counts, shingle_size)[row]
        )
    )
    keys, weights = np.unique(
        _pack_keys(row, shingles & _SHINGLE_MASK), return_counts=True
    )
    return Bags(
        len(texts),
        (keys >> np.uint64(_SHINGLE_BITS)).astype(np.int64),
        keys & _SHINGLE_MASK,
        weights,
    )


def weighted_jaccard(left: Bags, right: Bags) -> np.ndarray:
    """Compute the sum of minimum weights over the sum of maximum weights per row, or 0 if both bags are empty."""
    keys = _pack_keys(left.row, left.shingle), _pack_keys(right.row, right.shingle)
    _, left_idx, right_idx = np.intersect1d(
        *keys, assume_unique=True, return_indices=True
    )
    intersection = np.bincount(
        left.row[left_idx],
        np.minimum(left.weight[left_idx], right.weight[right_idx]),
        left.count,
    )
    return intersection / np.maximum(left.masses() + right.masses() - intersection, 1)


def compute_signatures(bags: Bags, num_registers: int) -> np.ndarray:
    """Compute each bag's BagMinHash signature as a row of 16-bit registers."""
    node_counts = np.frexp(bags.weight - 1)[1] + 1
    level = arrays.concat_ranges(np.zeros(len(node_counts), np.int64), node_counts)
    unit_offset = (1 << level) >> 1
    node_units = np.maximum(unit_offset, 1)
    remaining_weight = np.repeat(bags.weight, node_counts) - unit_offset
    seed = arrays.mix64(
        np.repeat(bags.shingle, node_counts) << np.uint64(8) | level.astype(np.uint64)
    )
    row, last_time = np.repeat(bags.row, node_counts), np.zeros(len(seed))

    min_times = np.full((bags.count, num_registers), np.inf)
    num_draws = 0
    while len(row):
        # All processes use the same batch sizes, so arrival times don't depend on which bag a process is in.
        draw_ids = np.arange(
            num_draws, num_draws + min(max(num_draws // 2, 1), 64), dtype=np.uint64
        )[:, None]
        bits = arrays.mix64(seed + arrays.mix64(draw_ids))
        low = bits.view(np.uint32)[:, ::2]
        high = bits.view(np.uint32)[:, 1::2]
        times = last_time - np.cumsum(np.log((high + 0.5) / 2**32), axis=0) / node_units
        last_time = times[-1].copy()
        partial_nodes = np.flatnonzero(remaining_weight < node_units)
        unit = arrays.mix64(bits[:, partial_nodes]).view(np.int64) & (
            node_units[partial_nodes] - 1
        )
        times[:, partial_nodes] = np.where(
            unit < remaining_weight[partial_nodes], times[:, partial_nodes], np.inf
        )
        register = low.astype(np.int64) * num_registers >> 32
        np.minimum.at(
            min_times.ravel(), (row * num_registers + register).ravel(), times.ravel()
        )

        active = np.flatnonzero(last_time < min_times.max(axis=1)[row])
        row, seed, last_time, node_units, remaining_weight = (
            array[active]
            for array in (row, seed, last_time, node_units, remaining_weight)
        )
        num_draws += len(draw_ids)
    return arrays.mix64(
        min_times.astype(np.float32).view(np.uint32).astype(np.uint64)
    ).astype(np.uint16)
