"""Word-level suffix array for a single shard, with batched pattern search."""

import numpy as np

from tillhouse.llm.arrays import RollingHash

SEPARATOR = 0


def room(symbols: np.ndarray) -> np.ndarray:
    """Return the distance from each position to the next separator. ``symbols`` must end with a separator."""
    ends = np.flatnonzero(symbols == SEPARATOR)
    return np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(symbols))


class SuffixArray:
    """Suffix array whose ``order`` sorts the suffixes of ``symbols``, each ending at the next separator."""

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        self._room = room(symbols)
        self.order = self._sorted()

    def _sorted(self) -> np.ndarray:
        """Sort suffixes by prefix doubling, re-sorting only those that are still tied."""
        order = np.flatnonzero(self.symbols)
        rank = np.zeros(len(self.symbols), np.int64)
        active = np.arange(len(order))
        keys = self.symbols[order]
        depth = 1
        while len(active):
            sort_indices = np.argsort(keys)
            order[active] = suffixes = order[active[sort_indices]]
            is_group_start = np.diff(keys[sort_indices], prepend=-1, append=-1) != 0
            rank[suffixes] = np.maximum.accumulate(active * is_group_start[:-1]) + 1
            is_tied = ~(is_group_start[:-1] & is_group_start[1:]) & (
                self._room[suffixes] >= depth
            )
            active = active[is_tied]
            suffixes = suffixes[is_tied]
            keys = rank[suffixes] * (len(order) + 1) + rank[suffixes + depth]
            depth *= 2
        return order

    def find(
        self, pattern: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each slice of ``pattern``, return the range of ``order`` whose suffixes start with it."""
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.order))
        for depth in range(lengths.max(initial=0)):
            active = np.flatnonzero((low < high) & (depth < lengths))
            targets = pattern[starts[active] + depth]
            low[active] = self._first_reaching(
                targets, depth, low[active], high[active]
            )
            high[active] = self._first_reaching(
                targets + 1, depth, low[active], high[active]
            )
        return low, high

    def longest(
        self, pattern: np.ndarray, starts: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and position of the longest match for each ``pattern`` suffix within a range of ``order``.

        Binary search visits both neighbours of the suffix's insertion point, one of which is the longest match.
        Each comparison is itself a binary search over rolling hashes, so long matches are cheap.
        """
        text_hasher = RollingHash(self.symbols)
        pattern_hasher = RollingHash(pattern)
        pattern_lengths = room(pattern)
        low, high = low.copy(), high.copy()
        best_len = np.zeros(len(starts), np.int64)
        best_pos = np.zeros(len(starts), np.int64)
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            text_pos = self.order[middle]
            pattern_pos = starts[active]
            lcp = np.zeros(len(active), np.int64)
            max_lcp = np.minimum(self._room[text_pos], pattern_lengths[pattern_pos])
            while (lcp < max_lcp).any():
                mid_lcp = (lcp + max_lcp + 1) // 2
                is_equal = text_hasher.of(
                    text_pos, text_pos + mid_lcp
                ) == pattern_hasher.of(pattern_pos, pattern_pos + mid_lcp)
                lcp = np.where(is_equal, mid_lcp, lcp)
                max_lcp = np.where(is_equal, max_lcp, mid_lcp - 1)
            is_longer = lcp > best_len[active]
            best_len[active[is_longer]], best_pos[active[is_longer]] = (
                lcp[is_longer],
                text_pos[is_longer],
            )
            is_less = self.symbols[text_pos + lcp] < pattern[pattern_pos + lcp]
            low[active[is_less]], high[active[~is_less]] = (
                middle[is_less] + 1,
                middle[~is_less],
            )
        return best_len, best_pos

    def _first_reaching(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return each range's lower bound: the first suffix whose symbol at ``depth`` is at least the target.

        Suffixes within a range must share their first ``depth`` symbols.
        """
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            is_less = self.symbols[self.order[middle] + depth] < targets[active]
            low[active[is_less]], high[active[~is_less]] = (
                middle[is_less] + 1,
                middle[~is_less],
            )
            active = active[low[active] < high[active]]
        return low
