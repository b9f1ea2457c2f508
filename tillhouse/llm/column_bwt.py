"""Column-wise construction of the suffix array, Burrows-Wheeler transform (BWT) and LCP array of a string collection.

Based on Bauer, Cox, Rosone and Sciortino, "Lightweight LCP construction for next-generation sequencing
datasets", 2012. Pass j inserts the length-j suffix of every string. Its rank and its longest common prefix
(LCP) with both neighbours are derived from a single scan of the previous pass's output.
Each pass therefore reads one file sequentially and writes the next, without ever comparing suffixes.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import flatten_bytes, sizes_to_offsets
from tillhouse.sources.folders import Folder

# Sentinel that terminates each string and matches nothing. Input strings must not contain this byte.
END_MARKER = 0xFF


class SuffixBlock(NamedTuple):
    """A block of sorted suffixes, each with its preceding symbol, LCP with the previous suffix, and position."""

    bwt: np.ndarray
    lcp: np.ndarray
    suffix: np.ndarray


class _SuffixColumn(NamedTuple):
    """The sorted suffixes inserted in one pass, with their target ``row`` and LCP with the next row (``below``)."""

    entries: SuffixBlock
    row: np.ndarray
    below: np.ndarray


class _BlockSpillFile:
    """A temporary file of blocks, written once and read back once in the same order."""

    def __init__(
        self, folder: Folder, dtypes: SuffixBlock, blocks: Iterable[SuffixBlock]
    ):
        self._files = folder.files
        self._path = folder.path(uuid4().hex)
        self._types = dtypes
        self._sizes = []
        with self._files.open_output_stream(self._path, compression=None) as stream:
            for block in blocks:
                self._sizes.append(len(block.bwt))
                for array in block:
                    stream.write(array)
        self.rows = sum(self._sizes)

    def drain(self) -> Iterator[SuffixBlock]:
        """Yield the blocks, then delete the file."""
        try:
            with self._files.open_input_stream(self._path, compression=None) as stream:
                for size in self._sizes:
                    yield SuffixBlock(
                        *(
                            np.frombuffer(stream.read(size * dtype.itemsize), dtype)
                            for dtype in self._types
                        )
                    )
        finally:
            self._files.delete_file(self._path)


class _ColumnScanner:
    """Computes the next column in a streaming scan of the blocks that contain the current one.

    A suffix extended by symbol c takes the rank of that c in the BWT. Its LCP with the extension of the previous
    or next c is one more than the minimum LCP between the two rows.
    Only the last occurrence of each symbol needs to be carried over from earlier blocks.
    """

    def __init__(self, column: _SuffixColumn):
        self._column = column
        self._nobody = len(column.row)
        self._counts = np.zeros(256, np.int64)
        self._rank, self._above, self._below = np.zeros(
            (3, len(column.row) + 1), np.int64
        )
        self._last = (
            column.entries.bwt[:0],
            column.entries.lcp[:0],
            np.zeros(0, np.int64),
        )

    def see(self, block: SuffixBlock, rows: np.ndarray, entry_ids: np.ndarray) -> None:
        """Process the next block, where ``rows`` are the positions of the column entries ``entry_ids``."""
        last_bwt, last_lcp, last_entry_ids = self._last
        bwt = np.concatenate([last_bwt, block.bwt])
        lcp = np.concatenate([last_lcp, block.lcp, block.lcp[:1]])
        row_to_entry = np.full(len(bwt), self._nobody, np.int32)
        row_to_entry[: len(last_bwt)], row_to_entry[rows + len(last_bwt)] = (
            last_entry_ids,
            entry_ids,
        )

        symbol_order = np.argsort(bwt, kind="stable")
        bucket_starts = np.searchsorted(
            bwt, np.arange(256, dtype=np.uint8), sorter=symbol_order
        )
        bucket_sizes = np.diff(bucket_starts, append=len(bwt))
        self._counts[last_bwt] -= 1
        in_column = (row_to_entry != self._nobody)[symbol_order]
        positions = np.flatnonzero(in_column)
        symbols = bwt[symbol_order[positions]]
        self._rank[row_to_entry[symbol_order[positions]]] = (
            self._counts[symbols] + positions - bucket_starts[symbols]
        )
        self._counts += bucket_sizes

        pairs = np.flatnonzero(in_column[:-1] | in_column[1:])
        prev_rows = symbol_order[pairs]
        next_rows = symbol_order[pairs + 1]
        same_symbol = bwt[prev_rows] == bwt[next_rows]
        # Sort the ranges in descending order so reduceat does no work on the gaps between them.
        prev_rows, next_rows = np.divmod(
            np.sort(prev_rows[same_symbol] << 32 | next_rows[same_symbol])[::-1],
            1 << 32,
        )
        extended_lcp = np.minimum.reduceat(
            lcp, np.column_stack([prev_rows, next_rows]).ravel() + 1
        )[::2] + np.int64(1)
        self._below[row_to_entry[prev_rows]], self._above[row_to_entry[next_rows]] = (
            extended_lcp,
            extended_lcp,
        )

        last_rows = np.sort(
            symbol_order[(bucket_starts + bucket_sizes - 1)[bucket_sizes > 0]]
        )
        self._last = (
            bwt[last_rows],
            np.minimum.reduceat(lcp[:-1], np.append(0, last_rows[:-1] + 1)),
            row_to_entry[last_rows],
        )

    def next_column(self, text: np.ndarray, num_strings: int) -> _SuffixColumn:
        entries = self._column.entries
        order = np.argsort(entries.bwt, kind="stable")[
            : np.count_nonzero(entries.bwt != END_MARKER)
        ]
        row = (
            num_strings
            + sizes_to_offsets(self._counts)[entries.bwt[order]]
            + self._rank[order]
        )
        suffix = entries.suffix[order] - 1
        extended = SuffixBlock(
            text[suffix - 1], self._above[order].astype(entries.lcp.dtype), suffix
        )
        return _SuffixColumn(extended, row, self._below[order])


def _merge_column(
    spill_file: _BlockSpillFile,
    column: _SuffixColumn,
    scanner: _ColumnScanner,
    block_rows: int,
) -> Iterator[SuffixBlock]:
    """Merge the column's suffixes into the previous pass's blocks, splitting any that exceed ``block_rows``."""
    insert_positions = column.row - np.arange(len(column.row))
    rows_read = start = 0
    for old_block in spill_file.drain():
        block_offset = rows_read + start
        rows_read = rows_read + len(old_block.bwt)
        stop = np.searchsorted(
            insert_positions,
            rows_read,
            "right" if rows_read == spill_file.rows else "left",
        )
        rows, size = (
            column.row[start:stop] - block_offset,
            len(old_block.bwt) + stop - start,
        )
        is_old = np.ones(size, bool)
        is_old[rows] = False
        block = SuffixBlock(*(np.empty(size, array.dtype) for array in old_block))
        for array, old_array in zip(block, old_block):
            array[is_old] = old_array
        block.lcp[np.minimum(rows + 1, size - 1)] = column.below[start:stop]
        for array, new_array in zip(block, column.entries):
            array[rows] = new_array[start:stop]
        scanner.see(block, rows, np.arange(start, stop))
        start = stop
        num_splits = -(-size // block_rows)
        yield from (
            [block]
            if num_splits == 1
            else map(
                SuffixBlock, *(np.array_split(array, num_splits) for array in block)
            )
        )


def sort_suffixes(
    strings: pa.Array, folder: str, block_rows: int = 1 << 17
) -> Iterator[SuffixBlock]:
    """Yield blocks of all suffixes in sorted order, with empty suffixes first and ties broken by input order.

    Positions index into the concatenated strings, each terminated by ``END_MARKER``. ``folder`` must be the URI of
    an existing directory that Arrow can open. Spill files get unique names there and are deleted once fully read.
    """
    if not len(strings):
        return
    data, offsets = flatten_bytes(strings)
    text = np.insert(data, offsets[1:], END_MARKER)
    num_strings = len(strings)
    dtypes = SuffixBlock(
        np.dtype(np.uint8),
        np.min_scalar_type(np.diff(offsets).max()),
        np.dtype(np.int32),
    )
    spill_dir = Folder(folder)

    suffix = (offsets[1:] + np.arange(num_strings)).astype(dtypes.suffix)
    zero_lcp = np.zeros(num_strings, dtypes.lcp)
    column = _SuffixColumn(
        SuffixBlock(text[suffix - 1], zero_lcp, suffix),
        np.arange(num_strings),
        zero_lcp,
    )
    spill_file = _BlockSpillFile(
        spill_dir, dtypes, [SuffixBlock(*(np.zeros(0, dtype) for dtype in dtypes))]
    )
    while len(column.row):
        scanner = _ColumnScanner(column)
        spill_file = _BlockSpillFile(
            spill_dir, dtypes, _merge_column(spill_file, column, scanner, block_rows)
        )
        column = scanner.next_column(text, num_strings)
    yield from spill_file.drain()
