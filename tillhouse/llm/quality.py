"""Line-level document quality scoring.

A conditional random field (CRF) estimates the probability that each line is good, using features of the line
and its two neighbours: character classes, length and repetition. A document's score is the length-weighted
mean of its line probabilities. Scores depend only on the text.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.crf import LinearChainCRF, fit_crf
from tillhouse.llm.rows import packed, text_or_empty, unpack_columns
from tillhouse.operators.columns import with_column_once
from tillhouse.operators.dedup import keep_first
from tillhouse.sources.scratch import materialize

# Byte classes counted per line. The last (newline and UTF-8 continuation bytes) is excluded from character counts.
_BYTE_CLASSES = (
    bytes(range(9)) + bytes(range(14, 32)) + b"\x7f",
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t\v\f\r",
    b".?",
    b"!",
    b",;:'\"()-",
    b"|/\\<>[]{}=_",
    b"#$%&*+@^`~",
    bytes(range(0xC0, 0x100)),
    b"\n" + bytes(range(0x80, 0xC0)),
)
_BYTE_TO_CLASS = np.argmax(
    [arrays.make_byte_mask(byte_class) for byte_class in _BYTE_CLASSES], axis=0
).astype(np.uint8)
_CAPITAL = arrays.make_byte_mask(string.ascii_uppercase.encode())
_SENTENCE_END = arrays.make_byte_mask(b'.?!"')


class LineFeatures(NamedTuple):
    """The document index (``row``), line position (``place``), length and features of each non-blank line."""

    row: np.ndarray
    place: np.ndarray
    length: np.ndarray
    features: np.ndarray


def _count_repeats(
    line_ids: np.ndarray, hashes: np.ndarray, num_lines: int
) -> np.ndarray:
    """Count the duplicate hashes in each line, excluding first occurrences."""
    keys = np.sort(
        line_ids.astype(np.uint64) << np.uint64(32)
        | arrays.mix64(hashes) >> np.uint64(32)
    )
    return np.bincount(
        (keys[1:][keys[1:] == keys[:-1]] >> np.uint64(32)).astype(np.int64),
        minlength=num_lines,
    )


def extract_line_features(texts: pa.Array) -> LineFeatures:
    data, offsets = arrays.flatten_bytes(texts)
    word_starts, word_ends, _ = arrays.find_word_bounds(
        ~arrays.WHITESPACE_MASK[data], offsets
    )
    line_breaks = np.concatenate([offsets, np.flatnonzero(data == ord("\n"))])
    word_offsets = np.unique(np.searchsorted(word_starts, line_breaks))
    starts = word_starts[word_offsets[:-1]]
    ends = word_ends[word_offsets[1:] - 1]
    num_lines = len(starts)
    word_counts = np.diff(word_offsets)
    line_ids = arrays.offsets_to_segment_ids(word_offsets)
    line_offsets = np.searchsorted(starts, offsets)
    row_ids = arrays.offsets_to_segment_ids(line_offsets)

    # Odd segments are lines; even segments are the gaps around them.
    segment_ids = arrays.offsets_to_segment_ids(
        np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [len(data)]])
    )
    num_classes = len(_BYTE_CLASSES)
    class_counts = np.bincount(
        segment_ids * num_classes + _BYTE_TO_CLASS[data],
        minlength=(2 * num_lines + 1) * num_classes,
    )
    class_counts = class_counts.reshape(-1, num_classes)[1::2, :-1]
    lengths = np.maximum(class_counts.sum(axis=1), 1)

    hasher = arrays.RollingHash(data)
    word_hashes = hasher.of(word_starts, word_ends)
    is_bigram = line_ids[1:] == line_ids[:-1]
    line_keys = hasher.of(starts, ends) + arrays.mix64(row_ids.astype(np.uint64))
    _, key_indices, key_counts = np.unique(
        line_keys, return_inverse=True, return_counts=True
    )
    features = [
        np.ones(num_lines),
        np.sqrt(class_counts / lengths[:, None]),
        np.tanh(np.log(lengths) / 8),
        1 / word_counts,
        np.tanh(lengths / word_counts / 16),
        _count_repeats(line_ids, word_hashes, num_lines) / word_counts,
        _count_repeats(
            line_ids[1:][is_bigram],
            hasher.of(word_starts[:-1], word_ends[1:])[is_bigram],
            num_lines,
        )
        / word_counts,
        np.bincount(
            line_ids[1:][is_bigram & (word_hashes[1:] == word_hashes[:-1])],
            minlength=num_lines,
        )
        / word_counts,
        _CAPITAL[data[starts]],
        _SENTENCE_END[data[ends - 1]],
        1 - 1 / key_counts[key_indices],
    ]
    return LineFeatures(
        row_ids,
        np.arange(num_lines) - line_offsets[row_ids],
        lengths,
        np.column_stack(features),
    )


def _sample_training_data(
    documents: DataFrame, labels: DataFrame, max_documents: int, max_lines: int
) -> pa.Table:
    """Return line ``features`` and the ``is_good`` label for a sample of documents, in deterministic hash order."""
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    votes = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("quality").alias("vote"))
        .filter(F.col("vote") != 0.5)
    )
    doc_ids = documents.select("doc_id").distinct()
    shuffled_labels = (
        votes.join(doc_ids, "doc_id")
        .withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
    )
    sampled_labels = F.broadcast(shuffled_labels.limit(max_documents))
    texts = keep_first(
        documents.select("doc_id", "text").join(sampled_labels, "doc_id"),
        ["draw"],
        [F.desc("text")],
    )

    def extract_flat_features(texts: pa.Array) -> pa.Array:
        lines = extract_line_features(texts)
        return arrays.make_list_array(
            np.repeat(lines.row, lines.features.shape[1]),
            len(texts),
            lines.features.ravel(),
        )

    features = arrays.make_text_udf(extract_flat_features, "array<double>")(
        "text"
    ).alias("features")
    line_count = (F.regexp_count(text_or_empty(), F.lit("\n+")) + 1).alias("lines")
    sample = materialize(
        texts.select(
            "draw", (F.col("vote") > 0.5).alias("is_good"), line_count, features
        )
    )
    excluded_hashes, remaining_lines = [], max_lines
    for doc_hash, num_lines in sorted(sample.select("draw", "lines").collect()):
        if num_lines <= remaining_lines:
            remaining_lines -= num_lines
        else:
            excluded_hashes.append(doc_hash)
    return sample.filter(~F.col("draw").isin(excluded_hashes)).toArrow().sort_by("draw")


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 5000,
    max_lines: int = 100_000,
) -> LinearChainCRF:
    """Fit a line quality model on ``documents`` using ``labels`` (``doc_id``, and ``quality`` as 0 or 1).

    Training uses a hash-based sample of whole documents, capped at ``max_documents`` and ``max_lines`` in total.
    Lines inherit their document's label. Documents are concatenated in pairs so that the model also
    sees label transitions within a sequence.

    Null labels and labels without an id or a matching document are ignored. Duplicate labels are resolved by
    majority vote, and ties are dropped. Documents are deduplicated by id, keeping the text that sorts last.
    With no labels, every line scores 0.5.
    """
    sample = _sample_training_data(documents, labels, max_documents, max_lines)
    num_features = extract_line_features(pa.array([""])).features.shape[1]
    flat_features = sample["features"].combine_chunks()
    offsets = arrays.sizes_to_offsets(
        flat_features.value_lengths().to_numpy() // num_features
    )
    row_ids = arrays.offsets_to_segment_ids(offsets)
    positions = np.arange(len(row_ids)) - offsets[row_ids // 2 * 2]
    is_good = sample["is_good"].to_numpy()[row_ids].astype(float)
    return fit_crf(
        flat_features.flatten().to_numpy().reshape(-1, num_features), positions, is_good
    )


def score_quality(documents: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Add ``score``, from 0 to 1: the expected fraction of characters in ``text`` that belong to good lines.

    Null, empty and whitespace-only texts score 0. Long texts are not truncated, and identical texts get identical
    scores. No shuffle is required. Empty input gives empty output. An existing ``score`` column is replaced.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        lines = extract_line_features(texts)
        good_chars = np.bincount(
            lines.row,
            lines.length * model.marginals(lines.features, lines.place),
            len(texts),
        )
        return pa.array(
            good_chars / np.maximum(np.bincount(lines.row, lines.length, len(texts)), 1)
        )

    return with_column_once(
        documents, "score", arrays.make_text_udf(score_batch, "double")("text")
    )


def score_lines(documents: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Add ``line_scores``: the probability that each non-blank line of ``text`` is good."""

    def score_batch(texts: pa.Array) -> pa.Array:
        lines = extract_line_features(texts)
        return arrays.make_list_array(
            lines.row, len(texts), model.marginals(lines.features, lines.place)
        )

    return documents.withColumn(
        "line_scores", arrays.make_text_udf(score_batch, "array<double>")("text")
    )


def filter_by_quality(
    documents: DataFrame, model: LinearChainCRF, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with all columns unchanged."""
    return unpack_columns(
        score_quality(packed(documents, text="text"), model).filter(
            F.col("score") >= threshold
        )
    )
