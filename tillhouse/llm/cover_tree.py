"""Cover trees over a block of vectors, and dual-tree maximum inner product search (MIPS).

The node-pair bound is from Curtin and Ram, "Dual-tree fast exact max-kernel search", 2014.
"""

import math

import numpy as np

from tillhouse.llm.arrays import sizes_to_offsets, concat_ranges, batch_by_size

NO_SCORE = np.iinfo(np.int64).min

# Ratio between the covering radii of consecutive levels.
_BASE = 1.3

# A node with at most this many points has one leaf child per point.
_LEAF_POINTS = 16

# Sibling query nodes are traversed in batches of up to this many points, so scoring is a matrix multiplication.
_GROUP_POINTS = 128


def _assign_centres(points: np.ndarray, distances: np.ndarray) -> np.ndarray:
    """Cover the points with balls of the next smaller radius, keeping each centre outside the other balls.

    Return each point's centre index. ``distances`` are measured from the first point, which remains a centre.
    """
    radius = distances.max()
    child_radius = _BASE ** math.floor(math.log(radius, _BASE) - 1e-9)
    squared_norms = np.einsum("ij,ij->i", points, points)
    centres = np.where(distances <= child_radius, 0, -1)
    for i in np.flatnonzero(centres < 0):
        if centres[i] < 0:
            is_covered = (
                squared_norms[i:] + squared_norms[i] - 2 * (points[i:] @ points[i])
                <= child_radius**2
            )
            centres[i:][is_covered & (centres[i:] < 0)] = centres[i] = i
    return centres


class CoverTree:
    """An array-backed cover tree with integer node ids and the root at 0.

    Each node covers ``size`` entries of ``order`` beginning at ``start``. The first entry is its centre.
    """

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.points = vectors.astype(np.float64)
        self.order = np.arange(len(vectors))
        nodes = [(0, len(vectors))]
        radii = []
        child_counts = []
        for start, size in nodes:
            radius, child_sizes = self._split(start, size) if size > 1 else (0.0, [])
            nodes.extend(
                zip(start + sizes_to_offsets(child_sizes), child_sizes)
                if size > 1
                else []
            )
            radii.append(radius)
            child_counts.append(len(child_sizes))
        self.start, self.size = np.array(nodes).T
        self.radius, self.centre = np.array(radii), self.order[self.start]
        self.norm = np.linalg.norm(self.points, axis=1)[self.centre]
        self._first_child = sizes_to_offsets(child_counts) + 1

    def _split(self, start: int, size: int) -> tuple[float, np.ndarray]:
        """Partition a node's points by child in place, and return its radius and child sizes."""
        indices = self.order[start : start + size]
        points = self.points[indices]
        distances = np.linalg.norm(points - points[0], axis=1)
        if size <= _LEAF_POINTS or not distances.any():
            return distances.max(), np.ones(size, np.int64)
        centres = _assign_centres(points, distances)
        indices[:] = indices[np.argsort(centres, kind="stable")]
        return distances.max(), np.unique(centres, return_counts=True)[1]

    def children(self, nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(
            self._first_child[nodes],
            self._first_child[nodes + 1] - self._first_child[nodes],
        )

    def members(self, nodes: np.ndarray) -> np.ndarray:
        return self.order[concat_ranges(self.start[nodes], self.size[nodes])]


class DualTreeSearch:
    """Finds the top ``k`` data points by inner product for each query, storing their ``scores`` and ``ids``.

    Ties go to the smaller id, and data points with the query's own id are excluded. Unfilled slots hold
    ``NO_SCORE``. ``scored`` counts the query-point inner products computed.
    """

    def __init__(
        self,
        query_tree: CoverTree,
        query_ids: np.ndarray,
        data_tree: CoverTree,
        data_ids: np.ndarray,
        k: int,
    ):
        self._queries = query_tree
        self._query_ids = query_ids
        self._data = data_tree
        self._data_ids = data_ids
        self._k = k
        self._floats_are_exact = query_tree.norm.max() * data_tree.norm.max() < 2**52
        self.scores = np.full((len(query_ids), k), NO_SCORE)
        self.ids = np.zeros((len(query_ids), k), np.int64)
        self.scored = 0
        root = np.zeros(1, np.int64)
        self._offer(query_tree.order, data_tree.centre[root])
        self._descend(root, root)

    def _descend(self, query_nodes: np.ndarray, frontier: np.ndarray) -> None:
        """Search the data subtrees in ``frontier``, whose centres have already been scored against ``query_nodes``."""
        queries, data = self._queries, self._data
        query_idx = queries.members(query_nodes)
        while len(
            frontier := self._promising(
                query_nodes, query_idx, frontier[data.size[frontier] > 1]
            )
        ):
            if (
                queries.radius[query_nodes].max() > data.radius[frontier].max()
                or len(query_idx) > _GROUP_POINTS
            ):
                next_nodes = np.concatenate(
                    [
                        queries.children(query_nodes),
                        query_nodes[queries.size[query_nodes] == 1],
                    ]
                )
                for batch in batch_by_size(queries.size[next_nodes], _GROUP_POINTS):
                    self._descend(next_nodes[batch], frontier)
                return
            should_expand = data.radius[frontier] >= data.radius[frontier].max() / _BASE
            children = data.children(frontier[should_expand])
            self._offer(
                query_idx,
                np.setdiff1d(
                    data.centre[children], data.centre[frontier], assume_unique=True
                ),
            )
            frontier = np.concatenate([frontier[~should_expand], children])

    def _promising(
        self, query_nodes: np.ndarray, query_idx: np.ndarray, frontier: np.ndarray
    ) -> np.ndarray:
        """Prune the frontier to data nodes whose upper bound reaches the lowest kth-best score of some query node."""
        queries, data = self._queries, self._data
        products = (
            queries.points[queries.centre[query_nodes]]
            @ data.points[data.centre[frontier]].T
        )
        norm_bounds = np.outer(
            queries.norm[query_nodes] + queries.radius[query_nodes],
            data.norm[frontier] + data.radius[frontier],
        )
        upper_bounds = (
            products
            + norm_bounds * (1 + 1e-9)
            - np.outer(queries.norm[query_nodes], data.norm[frontier])
        )
        thresholds = np.minimum.reduceat(
            self.scores[query_idx, -1], sizes_to_offsets(queries.size[query_nodes])[:-1]
        )
        return frontier[(upper_bounds >= thresholds[:, None]).any(axis=0)]

    def _offer(self, query_idx: np.ndarray, data_idx: np.ndarray) -> None:
        """Compute exact scores for the given queries and data points, and update each query's top k."""
        if self._floats_are_exact:
            scores = (
                self._queries.points[query_idx] @ self._data.points[data_idx].T
            ).astype(np.int64)
        else:
            scores = self._queries.vectors[query_idx] @ self._data.vectors[data_idx].T
        self.scored += scores.size
        scores[self._query_ids[query_idx, None] == self._data_ids[data_idx]] = NO_SCORE
        scores = np.hstack([self.scores[query_idx], scores])
        rows, columns = np.nonzero(
            scores >= np.partition(scores, -self._k, axis=1)[:, [-self._k]]
        )
        current_ids = self.ids[query_idx]
        candidate_ids = np.concatenate(
            [np.zeros(self._k, np.int64), self._data_ids[data_idx]]
        )
        ids = np.where(
            columns < self._k,
            current_ids[rows, columns % self._k],
            candidate_ids[columns],
        )
        scores = scores[rows, columns]
        row_starts = np.searchsorted(rows, np.arange(len(query_idx)))
        top_k = np.lexsort([ids, ~scores, rows])[
            row_starts[:, None] + np.arange(self._k)
        ]
        self.scores[query_idx], self.ids[query_idx] = scores[top_k], ids[top_k]
