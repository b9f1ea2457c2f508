"""Shared NumPy and Arrow helpers for processing text as flat byte arrays in size-limited batches."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 19

# Each Arrow batch sent to Python has several off-heap copies, and Spark's default allows 64 MiB per copy.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 7 << 20


def batch_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")),
        )
        yield slice(start, stop)
        start = stop


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Wrap ``func``, which maps Arrow text arrays to one value per row, as a Spark UDF.

    Nulls are passed as empty strings. Each call receives up to ``slice_bytes`` of text or a single longer row,
    so task memory scales with the longest text rather than the partition. To limit memory further, this also
    lowers the session's Arrow batch size unless it is already configured.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)

    @F.arrow_udf(return_type)
    def apply_in_batches(*texts: pa.Array) -> pa.Array:
        sizes = sum(
            pc.binary_length(column).to_numpy().astype(np.int64) + 64
            for column in texts
        )
        batches = batch_by_size(sizes, slice_bytes)
        return pa.concat_arrays(
            [func(*[column[batch] for column in texts]) for batch in batches]
        )

    return lambda *texts: apply_in_batches(
        *[F.coalesce(text, F.lit("")) for text in texts]
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and their start offsets followed by the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def make_byte_mask(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the given byte values."""
    return np.isin(np.arange(256), list(byte_values))


WHITESPACE_MASK = make_byte_mask(b" \t\n\v\f\r")


def find_word_bounds(
    in_word: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts and ends of ``in_word`` runs within each text, and each text's offset in words."""
    is_continuation = np.zeros(len(in_word) + 1, bool)
    is_continuation[1:-1] = in_word[1:] & in_word[:-1]
    is_continuation[offsets] = False
    starts = np.flatnonzero(in_word & ~is_continuation[:-1])
    return (
        starts,
        np.flatnonzero(in_word & ~is_continuation[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def make_list_array(
    row_ids: np.ndarray, num_rows: int, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Group ``values`` into ``num_rows`` lists. ``row_ids`` gives each value's row and must be sorted ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_ids, np.arange(num_rows + 1)).astype(np.int32), values
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


class RollingHash:
    """Karp-Rabin fingerprints for any substring of a sequence. Hashes are deterministic across tasks."""

    _BASE = 0xD1342543DE82EF95

    def __init__(self, symbols: np.ndarray):
        self._unshift = self._powers(pow(self._BASE, -1, 1 << 64), len(symbols) + 1)
        self._sums = self._powers(self._BASE, len(symbols) + 1)
        self._sums[1:] *= np.add(symbols, 1, dtype=np.uint64, casting="unsafe")
        np.cumsum(self._sums, out=self._sums)

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._unshift[starts]

    @staticmethod
    def _powers(base: int, count: int) -> np.ndarray:
        powers = np.full(count, base, np.uint64)
        powers[0] = 1
        return np.cumprod(powers, out=powers)
