"""Detect benchmark contamination in a training corpus using suffix arrays.

Each task splits its corpus partition into shards and builds a word-level suffix array per shard. Every
suffix of the benchmark items is then looked up by binary search, yielding all occurrences of each item's
windows (word n-grams) and the longest verbatim match. The benchmark is broadcast in size-bounded blocks,
so the corpus is never shuffled.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Words outside
the benchmark vocabulary cannot be part of a match, so they are encoded as separators.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.rows import digest, packed, text_or_empty, unpack_columns
from tillhouse.llm.suffix_array import SEPARATOR, SuffixArray
from tillhouse.operators.columns import with_column_once
from tillhouse.operators.dedup import keep_first
from tillhouse.operators.joins import Lookup
from tillhouse.operators.running import RunningAggregate, with_running_aggregates

_NORMALIZATION_TABLE = bytes(
    byte if chr(byte).isalnum() or byte > 127 else 0
    for byte in bytes(range(256)).lower()
)
_RESULT_TYPES = {
    "spans": "array<struct<start: long, end: long>>",
    "item_ids": "array<string>",
    "matches": "array<struct<item_id: string, item_start: long, start: long, length: long>>",
}


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize the texts, returning a flat array of words and each text's offset into it."""
    data, offsets = arrays.flatten_bytes(texts)
    data = np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
    starts, ends, word_offsets = arrays.find_word_bounds(data != 0, offsets)
    buffers = [
        None,
        pa.py_buffer(arrays.sizes_to_offsets(ends - starts)),
        pa.py_buffer(data[data != 0]),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers), word_offsets


def _encode_words(
    words: pa.Array, offsets: np.ndarray, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token IDs, with a separator after each text, and each text's start position."""
    token_ids = (
        pc.add(pc.index_in(words, vocabulary), 1).fill_null(SEPARATOR).to_numpy()
    )
    return np.insert(token_ids, offsets[1:], SEPARATOR), offsets[:-1] + np.arange(
        len(offsets) - 1
    )


def _index_benchmark_block(items: pa.Table, window: int) -> dict:
    """Encode a benchmark block as token IDs and record the item, start and length of each window."""
    words, offsets = _split_words(items["text"].combine_chunks())
    vocabulary = words.unique()
    token_ids, item_offsets = _encode_words(words, offsets, vocabulary)
    word_counts = np.diff(offsets)
    window_counts = np.maximum(word_counts - window + 1, np.sign(word_counts))
    return {
        "ids": items["item_id"].combine_chunks(),
        "vocabulary": vocabulary,
        "symbols": token_ids,
        "firsts": item_offsets,
        "items": np.repeat(np.arange(len(word_counts)), window_counts),
        "starts": arrays.concat_ranges(item_offsets, window_counts),
        "lengths": np.repeat(np.minimum(word_counts, window), window_counts),
    }


class _ShardSearch:
    """Search one corpus shard for one benchmark block. Each result contains one list per document."""

    def __init__(self, texts: pa.Array, block: dict):
        words, offsets = _split_words(texts)
        token_ids, self._firsts = _encode_words(words, offsets, block["vocabulary"])
        self.n_words = np.diff(offsets)
        self._block = block
        self._index = SuffixArray(token_ids)

        low, high = self._index.find(
            block["symbols"], block["starts"], block["lengths"]
        )
        matched = np.flatnonzero(low < high)
        self._found = matched[np.lexsort([block["lengths"][matched], low[matched]])]
        self._low, self._high, lengths = (
            low[self._found],
            high[self._found],
            block["lengths"][self._found],
        )

        # Sorting makes duplicate windows adjacent, so their occurrences are listed only once.
        group_starts = np.flatnonzero(
            np.diff(self._low, prepend=-1) | np.diff(lengths, prepend=-1)
        )
        counts = (self._high - self._low)[group_starts]
        self._equal_windows = np.append(group_starts, len(matched))
        self._windows = np.repeat(np.arange(len(group_starts)), counts)
        self._starts = self._index.order[
            arrays.concat_ranges(self._low[group_starts], counts)
        ]
        self._ends = self._starts + lengths[group_starts][self._windows]

    def spans(self) -> pa.Array:
        """Return the word ranges covered by matched windows, merging overlapping and adjacent ranges."""
        starts = np.sort(self._starts)
        ends = np.sort(self._ends)
        is_gap = np.append(starts, len(self._index.symbols)) > np.append(-1, ends)
        starts = starts[is_gap[:-1]]
        ends = ends[is_gap[1:]]
        rows = self._rows(starts)
        return self._lists(
            rows,
            arrays.make_struct_array(
                start=starts - self._firsts[rows], end=ends - self._firsts[rows]
            ),
        )

    def item_ids(self) -> pa.Array:
        rows, windows = np.divmod(
            np.unique(self._rows(self._starts) << 32 | self._windows), 1 << 32
        )
        counts = np.diff(self._equal_windows)[windows]
        items = self._block["items"][
            self._found[arrays.concat_ranges(self._equal_windows[windows], counts)]
        ]
        rows, items = np.divmod(
            np.unique(np.repeat(rows, counts) << 32 | items), 1 << 32
        )
        return self._lists(rows, self._block["ids"].take(items))

    def matches(self) -> pa.Array:
        """Return the longest match in the shard for each matched item."""
        items = self._block["items"][self._found]
        item_starts = self._block["starts"][self._found]
        lengths, starts = self._index.longest(
            self._block["symbols"], item_starts, self._low, self._high
        )
        by_length = np.argsort(-lengths, kind="stable")
        longest = by_length[np.unique(items[by_length], return_index=True)[1]]
        longest = longest[np.argsort(starts[longest])]
        rows = self._rows(starts[longest])
        matches = arrays.make_struct_array(
            item_id=self._block["ids"].take(items[longest]),
            item_start=item_starts[longest] - self._block["firsts"][items[longest]],
            start=starts[longest] - self._firsts[rows],
            length=lengths[longest],
        )
        return self._lists(rows, matches)

    def _rows(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._firsts, positions, "right") - 1

    def _lists(self, rows: np.ndarray, values: pa.Array) -> pa.Array:
        return arrays.make_list_array(rows, len(self._firsts), values)


def _build_search_columns(
    benchmark: DataFrame, window: int, block_bytes: int, shard_bytes: int
) -> Iterator[Column]:
    """Build a column per benchmark block (at least one) with ``n_words`` and the search results for ``text``."""
    items = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty().alias("text")
    )
    item_bytes = F.octet_length("text") + 16
    num_blocks = (items.agg(F.sum(item_bytes)).first()[0] or 0) // block_bytes + 1
    blocks = [items]
    if num_blocks > 1:
        with_offsets = with_running_aggregates(
            items,
            [],
            ["item_id"],
            {"offset": RunningAggregate("sum", item_bytes, "previous")},
        )
        blocks = [
            with_offsets.filter(F.expr(f"offset div {block_bytes}") == block_id)
            for block_id in range(num_blocks)
        ]

    def build_search_column(block: DataFrame) -> Column:
        broadcast_block = benchmark.sparkSession.sparkContext.broadcast(
            _index_benchmark_block(block.toArrow(), window)
        )

        def search(texts: pa.Array) -> pa.Array:
            shard = _ShardSearch(texts, broadcast_block.value)
            return arrays.make_struct_array(
                n_words=shard.n_words,
                spans=shard.spans(),
                item_ids=shard.item_ids(),
                matches=shard.matches(),
            )

        schema = ", ".join(["n_words long", *map(" ".join, _RESULT_TYPES.items())])
        return arrays.make_text_udf(search, schema, shard_bytes)("text")

    return map(build_search_column, blocks)


def _count_covered_positions(spans_col: str) -> Column:
    """Count the distinct positions covered by sorted, possibly overlapping spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        newly_covered = max_end - F.greatest(acc["reach"], span["start"])
        return F.struct(
            (acc["total"] + newly_covered).alias("total"), max_end.alias("reach")
        )

    return F.aggregate(
        spans_col, F.expr("struct(0L AS total, 0L AS reach)"), merge_span
    )["total"]


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    max_words_per_hit: int = 20,
    block_bytes: int = 8 << 20,
    shard_bytes: int = 2 << 20,
) -> DataFrame:
    """Measure how much of each document's ``text`` overlaps with ``benchmark`` (``item_id``, ``text``).

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. Adds ``n_words``;
    ``spans``, the word ranges covered by matched windows; ``n_hit``, the word count of those ranges;
    ``item_ids``, sorted as strings; and ``contaminated``, true if there are hits and they make up at least
    ``1 / max_words_per_hit`` of the words. Block and shard sizes bound task memory and do not affect the counts.

    Null and empty texts have no words, so such documents are clean and such items match nothing. A long text
    is searched in full as its own shard. Duplicate documents each get a result. Duplicate item IDs are listed
    once; items with a null ID count as hits but are not listed. An empty benchmark marks every document clean,
    and an empty corpus gives an empty result. Existing columns with the output names are overwritten.
    """
    search_cols = _build_search_columns(benchmark, window, block_bytes, shard_bytes)
    results = with_column_once(
        packed(documents, text="text"), "found", next(search_cols)
    ).select("row", "text", "found.*")

    # Each additional block needs another corpus scan; only documents with hits are joined back.
    join_key = digest(text_or_empty())
    for search_col in search_cols:
        hits = with_column_once(documents.select("text"), "more", search_col).filter(
            F.size("more.spans") > 0
        )
        hits_lookup = Lookup(
            keep_first(hits.select(join_key.alias("key"), "more"), ["key"], ["key"]),
            ["key"],
        )
        merged_cols = {
            name: F.concat(name, F.coalesce(f"more.{name}", F.array()))
            for name in ("spans", "item_ids")
        }
        results = (
            hits_lookup.attach(results.withColumn("key", join_key))
            .withColumns(merged_cols)
            .drop("more")
        )

    results = results.withColumns(
        {
            "spans": F.array_sort("spans"),
            "item_ids": F.array_distinct(F.array_compact("item_ids")),
        }
    )
    results = results.withColumns(
        {
            "n_hit": _count_covered_positions("spans"),
            "item_ids": F.array_sort("item_ids"),
        }
    )
    is_contaminated = (F.col("n_hit") > 0) & (
        max_words_per_hit * F.col("n_hit") >= F.col("n_words")
    )
    results = results.withColumn("contaminated", is_contaminated)
    return unpack_columns(
        results, "n_words", "n_hit", "spans", "item_ids", "contaminated"
    )


def remove_contaminated(
    documents: DataFrame, benchmark: DataFrame, **kwargs: int
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags given ``kwargs``, leaving all columns unchanged."""
    annotated = find_contamination(packed(documents, text="text"), benchmark, **kwargs)
    return unpack_columns(annotated.filter(~F.col("contaminated")))


def find_longest_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    block_bytes: int = 8 << 20,
    shard_bytes: int = 2 << 20,
) -> DataFrame:
    """Return the longest verbatim match across all shards for each item with a matching window.

    A match covers ``length`` words, starting at word ``item_start`` of the item and word ``start`` of
    document ``doc_id``. Ties are broken arbitrarily.
    """
    search_cols = _build_search_columns(benchmark, window, block_bytes, shard_bytes)
    matches = reduce(
        DataFrame.union,
        [
            documents.select("doc_id", F.inline(search_col["matches"]))
            for search_col in search_cols
        ],
    )
    return keep_first(matches, ["item_id"], [F.desc("length"), "doc_id", "start"])
