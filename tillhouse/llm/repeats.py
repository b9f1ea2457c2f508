"""Exact substring deduplication using suffix arrays built column by column.

A window (a substring of the given length) is repeated if its suffix shares a prefix at least that long with an
adjacent suffix array entry. A single array over the corpus would have to pass through one machine, and
column-wise construction takes one step per byte of the longest string. The corpus is therefore split into short
fragments and partitioned into collections so that identical windows always end up together:

1. A window's anchor is its minimizer, the fixed-length substring with the smallest hash, so identical windows
   have identical anchors. Consecutive windows that share an anchor form a fragment.
2. A fragment with a unique anchor cannot contain a repeat, so it is never shuffled.
3. The rest are hash-partitioned by anchor, and each anchor is replaced with a short tag. Repeats are found from
   each collection's suffix array, Burrows-Wheeler transform and longest common prefix (LCP) array.
4. Hot anchors, those with too many fragments, are extended until their fragments split into small groups.

Duplicate texts and duplicate fragments are repeats by definition, so only one copy of each is indexed.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.column_bwt import sort_suffixes
from tillhouse.llm.rows import (
    join_on_digest,
    digest,
    packed,
    text_bytes,
    unpack_columns,
)
from tillhouse.operators.columns import with_column_once
from tillhouse.operators.dedup import keep_first
from tillhouse.operators.joins import Lookup
from tillhouse.sources.scratch import materialize, create_scratch_folder

# Number of window bytes outside the anchor. Larger values give fewer anchors but longer strings to index.
_SLACK = 95

# A tag is a marker byte that never occurs in UTF-8, followed by the anchor id as three base-254 digits.
_TAG_MARK, _TAG_BYTES = 0xFE, 4

# ``left`` and ``right`` are the bytes on either side of the anchor. Each window covers ``slack`` of them in total.
_FRAGMENT_COLUMNS = ("text_id", "start", "anchor", "left", "right", "slack")
_BOUNDS_SCHEMA = """bounds array<struct<hash: long, start: int, left: int, right: int>>,
    stutters array<struct<start: int, end: int>>"""


def _flag_tandem_repeats(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Flag fragments that overlap and equal the previous one, as when a word is repeated many times in a row."""
    is_repeat = np.zeros(len(starts) + 1, bool)
    is_repeat[1:-1] = (
        (hashes[1:] == hashes[:-1])
        & (starts[1:] < ends[:-1])
        & (np.diff(starts) == np.diff(ends))
    )
    for first, last in np.flatnonzero(np.diff(is_repeat)).reshape(-1, 2):
        earlier = data[starts[first] : ends[last - 1]]
        later = data[starts[first + 1] : ends[last]]
        is_repeat[first + 1 : last + 1] = np.array_equal(earlier, later)
    return is_repeat[:-1]


def _compute_fragment_bounds(texts: pa.Array, length: int, slack: int) -> pa.Array:
    """Compute each text's fragment ``bounds``: the anchor ``hash``, ``start``, ``left`` and ``right``.

    For a tandem repeat, only the first fragment is returned, and the span of the whole run is added to ``stutters``.
    """
    data, offsets = arrays.flatten_bytes(texts)
    anchor_length = length - slack
    hasher = arrays.RollingHash(data)
    hashes = hasher.of(
        slice(0, max(len(data) + 1 - anchor_length, 0)), slice(anchor_length, None)
    )
    minimizers = hashes & np.uint64(0xFFFFFFFF << 32) | np.arange(
        len(hashes), dtype=np.uint64
    )
    width = 1
    while step := min(width, slack + 1 - width):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step

    boundaries = np.union1d(
        np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1, offsets
    )
    row_ids = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    first_pos, last_pos = boundaries[:-1], np.minimum(
        boundaries[1:] - 1, offsets[row_ids + 1] - length
    )
    row_ids, first_pos, last_pos = (
        values[first_pos <= last_pos] for values in (row_ids, first_pos, last_pos)
    )
    anchor_pos = minimizers[first_pos].astype(np.uint32).astype(np.int64)
    starts = (first_pos - offsets[row_ids]).astype(np.int32)
    ends = (last_pos + length - offsets[row_ids]).astype(np.int32)
    left = (anchor_pos - first_pos).astype(np.int32)
    right = (last_pos + slack - anchor_pos).astype(np.int32)
    bounds = arrays.make_struct_array(
        hash=hashes[anchor_pos].view(np.int64), start=starts, left=left, right=right
    )

    run_first = np.flatnonzero(
        ~_flag_tandem_repeats(
            data, first_pos, last_pos + length, hasher.of(first_pos, last_pos + length)
        )
    )
    run_last = run_first + np.diff(run_first, append=len(row_ids)) - 1
    tandem_spans = arrays.make_struct_array(
        start=starts[run_first], end=ends[run_last]
    ).filter(run_last > run_first)
    return arrays.make_struct_array(
        bounds=arrays.make_list_array(
            row_ids[run_first], len(texts), bounds.take(run_first)
        ),
        stutters=arrays.make_list_array(
            row_ids[run_first][run_last > run_first], len(texts), tandem_spans
        ),
    )


def _extract_fragments(
    contents: DataFrame, bounds: DataFrame, length: int, slack: int
) -> DataFrame:
    """Extract the fragments described by ``bounds``, once per distinct text."""
    bounds_list = F.collect_list(F.struct("start", "left", "right", "crowded")).alias(
        "bounds"
    )
    bounds_by_text = materialize(
        bounds.groupBy("digest", "text_id", "copies").agg(bounds_list)
    )
    # Duplicate texts differ only by input partition id, so use it as the salt for hot keys.
    salted = contents.withColumn("reader", F.spark_partition_id())
    matched = join_on_digest(bounds_by_text.drop("bounds"), salted, "inner").select(
        "text_id", "content"
    )
    texts = keep_first(matched, ["text_id"], ["text_id"]).join(
        bounds_by_text.hint("merge"), "text_id"
    )
    anchor_start = F.col("start") + F.col("left") + 1
    return texts.select("text_id", "content", F.inline("bounds")).select(
        "text_id",
        "start",
        digest(F.substring("content", anchor_start, length - slack)).alias("anchor"),
        F.substring("content", F.col("start") + 1, F.col("left")).alias("left"),
        F.substring("content", anchor_start + (length - slack), F.col("right")).alias(
            "right"
        ),
        F.lit(slack).alias("slack"),
        "crowded",
    )


def _extend_anchors(fragments: DataFrame, slack: int) -> DataFrame:
    """Halve the slack by extending each window's anchor on the side that holds at least half of that slack."""
    new_slack = slack // 2
    extension = slack - slack // 2
    left_size = F.length("left")
    trim_size = F.greatest(F.length("left") - new_slack, F.lit(0))
    left_updates = {
        "anchor": digest(
            F.concat(F.lit(b"<"), F.substring("left", -extension, extension), "anchor")
        ),
        "left": F.substring("left", 1, left_size - extension),
        "right": F.substring("right", 1, new_slack),
    }
    right_updates = {
        "anchor": digest(
            F.concat(F.lit(b">"), F.substring("right", 1, extension), "anchor")
        ),
        "start": F.col("start") + trim_size,
        "left": F.substring("left", trim_size + 1, new_slack),
        "right": F.substring("right", extension + 1, new_slack),
    }
    extended_left = fragments.filter(left_size >= extension).withColumns(left_updates)
    extended_right = fragments.filter(F.length("right") >= extension).withColumns(
        right_updates
    )
    return extended_left.union(extended_right).withColumn("slack", F.lit(new_slack))


def _split_hot_anchors(
    hot_fragments: DataFrame, length: int, slack: int, limit: int
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Turn the fragments of crowded anchors into spans of copies, and fragments with ``limit`` to an anchor at most."""
    key_cols = ["anchor", "left", "right", "slack"]
    end = (
        F.col("start")
        + F.length("left")
        + (length - F.col("slack"))
        + F.length("right")
    )
    spans, fragments = [], []
    while not hot_fragments.isEmpty():
        first_occurrence = F.min(F.struct("text_id", "start")).alias("first")
        distinct = materialize(
            hot_fragments.groupBy(*key_cols).agg(
                first_occurrence, F.count("*").alias("copies")
            )
        )
        duplicates = Lookup(
            distinct.filter(F.col("copies") > 1).select(*key_cols), key_cols
        )
        spans.append(
            duplicates.attach(hot_fragments, "left_semi").select(
                "text_id", "start", end.alias("end")
            )
        )

        anchor_counts = Lookup(
            distinct.groupBy("anchor").count().filter(F.col("count") > 1), ["anchor"]
        )
        with_counts = anchor_counts.attach(
            distinct.select("first.*", *key_cols), "inner"
        )
        fragments.append(
            with_counts.filter(F.col("count") <= limit).select(*_FRAGMENT_COLUMNS)
        )
        hot_fragments = materialize(
            _extend_anchors(
                with_counts.filter(F.col("count") > limit).select(*_FRAGMENT_COLUMNS),
                slack,
            )
        )
        slack //= 2
    return spans, fragments


def _find_repeats_in_collection(
    fragments: pa.Table, length: int, scratch_uri: str
) -> pa.Table:
    """Return the ``text_id``, ``start`` and ``end`` of the repeated windows in each fragment.

    A window is encoded as its slack bytes plus the tag, which aligns identical windows. All windows in a fragment
    overlap at its anchor, so the first and last repeated windows determine the whole span.
    """
    text_id, start, anchor, left, right, slack = (
        fragments[name].combine_chunks() for name in _FRAGMENT_COLUMNS
    )
    anchor_ids = anchor.dictionary_encode().indices.to_numpy()
    digits = [
        np.full(len(anchor_ids), _TAG_MARK),
        *(anchor_ids // _TAG_MARK**power % _TAG_MARK for power in range(3)),
    ]
    tags = pa.array(
        np.column_stack(digits).astype(np.uint8).view(np.uint32).ravel()
    ).view(pa.binary(_TAG_BYTES))
    separator = pa.scalar(b"", left.type)
    tagged = pc.binary_join_element_wise(
        left, tags.cast(left.type), right, separator
    ).dictionary_encode()
    _, unique_rows, inverse, counts = np.unique(
        tagged.indices, return_index=True, return_inverse=True, return_counts=True
    )

    sizes = pc.binary_length(tagged.dictionary).to_numpy()
    min_lcp = slack.to_numpy()[unique_rows] + _TAG_BYTES
    first = np.where(counts > 1, 0, sizes)
    last = np.where(counts > 1, sizes - min_lcp, -1)
    indexed_ids = np.flatnonzero(
        np.isin(anchor_ids[unique_rows], anchor_ids[unique_rows[counts == 1]])
    )
    offsets = arrays.sizes_to_offsets(sizes[indexed_ids] + 1)
    prev_suffix = np.zeros(1, np.int32)
    for block in sort_suffixes(tagged.dictionary.take(indexed_ids), scratch_uri):
        rows = np.flatnonzero(block.lcp >= min_lcp.min())
        for suffixes in (
            block.suffix[rows],
            np.append(prev_suffix, block.suffix)[rows],
        ):
            segments = np.searchsorted(offsets, suffixes, "right") - 1
            is_repeat = block.lcp[rows] >= min_lcp[indexed_ids[segments]]
            string_ids = indexed_ids[segments[is_repeat]]
            positions = (suffixes - offsets[segments])[is_repeat].astype(first.dtype)
            np.minimum.at(first, string_ids, positions)
            np.maximum.at(last, string_ids, positions)
        prev_suffix = block.suffix[-1:]

    bounds = {
        "start": start.to_numpy() + first[inverse],
        "end": start.to_numpy() + last[inverse] + length,
    }
    spans = pa.table(
        {
            "text_id": text_id,
            **{name: bound.astype(np.int32) for name, bound in bounds.items()},
        }
    )
    return spans.filter(last[inverse] >= 0)


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted ``spans`` array per ``text_id``."""
    window = Window.partitionBy("text_id").orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = spans.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    )
    runs = flagged.withColumn("run", F.count_if("opens").over(window)).groupBy(
        "text_id", "run"
    )
    merged = runs.agg(
        F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("span")
    )
    return merged.groupBy("text_id").agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )


def _find_repeated_spans(
    documents: DataFrame, length: int, anchor_fragments: int, collection_fragments: int
) -> DataFrame:
    """Return ``digest``, ``copies`` and ``spans`` for each distinct text that contains a repeat."""
    slack = min(_SLACK, length // 2)
    contents = documents.select(text_bytes().alias("content")).filter(
        F.length("content") >= length
    )
    contents = contents.withColumn("digest", digest(F.col("content")))
    bounds_udf = arrays.make_text_udf(
        lambda texts: _compute_fragment_bounds(texts, length, slack), _BOUNDS_SCHEMA
    )
    texts = contents.withColumns(
        {
            "size": F.length("content"),
            "cuts": bounds_udf(F.col("content").cast("string")),
        }
    )
    texts = materialize(
        texts.select(
            F.monotonically_increasing_id().alias("text_id"), "digest", "size", "cuts.*"
        )
    )

    digest_counts = texts.groupBy("digest").agg(
        F.min("text_id").alias("original"), F.count("*").alias("copies")
    )
    distinct_texts = Lookup(
        digest_counts.filter(F.col("copies") > 1), ["digest"]
    ).attach(texts)
    distinct_texts = distinct_texts.filter(
        F.coalesce(F.col("original") == F.col("text_id"), F.lit(True))
    )
    full_text_spans = distinct_texts.filter(F.col("copies") > 1).selectExpr(
        "text_id", "0 AS start", "size AS end"
    )

    anchors = distinct_texts.select("digest", "text_id", "copies", F.inline("bounds"))
    shared_anchors = Lookup(
        anchors.groupBy("hash").count().filter(F.col("count") > 1), ["hash"]
    )
    candidate_bounds = shared_anchors.attach(anchors, "inner").withColumn(
        "crowded", F.col("count") > anchor_fragments
    )
    candidates = materialize(
        _extract_fragments(contents, candidate_bounds, length, slack)
    )
    spans, fragments = _split_hot_anchors(
        candidates.filter("crowded").select(*_FRAGMENT_COLUMNS),
        length,
        slack,
        anchor_fragments,
    )
    fragments = reduce(
        DataFrame.union,
        fragments,
        candidates.filter(~F.col("crowded")).select(*_FRAGMENT_COLUMNS),
    )

    scratch_folder = create_scratch_folder(documents.sparkSession, "columns")
    scratch_folder.create()
    scratch_uri = scratch_folder.uri
    num_collections = max(1, math.ceil(fragments.count() / collection_fragments))
    collections = fragments.groupBy(
        F.pmod(F.xxhash64("anchor"), F.lit(num_collections))
    )
    matched_spans = collections.applyInArrow(
        lambda table: _find_repeats_in_collection(table, length, scratch_uri),
        "text_id long, start int, end int",
    )
    tandem_spans = distinct_texts.select("text_id", F.inline("stutters"))
    merged_spans = _merge_spans(
        reduce(DataFrame.union, [matched_spans, full_text_spans, tandem_spans, *spans])
    )
    return merged_spans.join(
        distinct_texts.select("text_id", "digest", "copies"), "text_id"
    ).drop("text_id")


def _remove_spans(content: Column, spans: Column) -> Column:
    """Return the bytes outside ``spans``. Segments are concatenated as strings, which preserves their bytes."""
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.length(content)))
    segments = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(content, start + 1, end - start).cast("string"),
    )
    return F.array_join(segments, "").cast("binary")


def remove_repeats(
    documents: DataFrame,
    length: int = 400,
    anchor_fragments: int = 1024,
    collection_fragments: int = 16_384,
) -> DataFrame:
    """Remove every substring of ``length`` bytes that occurs more than once in ``text``, within or across documents.

    Adds ``spans``, the ``start`` and exclusive ``end`` of each maximal run of repeated bytes, and ``kept``, the
    remaining bytes. All occurrences are removed, including overlapping ones, and a span boundary may split a
    multi-byte character. ``anchor_fragments`` and ``collection_fragments`` limit the work per task without affecting
    the result. Executors write column files under ``spark.checkpoint.dir``, so Arrow must be able to open it.

    Null text is treated as empty. Texts shorter than ``length`` are unchanged, and long texts are searched in full.
    Duplicate rows count as repeats regardless of their ids. Empty input gives empty output. Existing ``spans`` and
    ``kept`` columns are replaced.
    """
    spans = _find_repeated_spans(
        documents, length, anchor_fragments, collection_fragments
    )
    df = join_on_digest(spans, packed(documents, digest=digest(text_bytes())))
    df = df.withColumn("spans", F.coalesce("spans", F.array()))
    df = with_column_once(
        df, "content", F.coalesce("row.text", F.lit("")).cast("binary")
    )
    return unpack_columns(
        df.withColumn("kept", _remove_spans(F.col("content"), F.col("spans"))),
        "spans",
        "kept",
    )
