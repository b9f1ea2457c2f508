"""Token counting without tokenizing each document.

A subword tokenizer first splits a text into pre-tokens and then splits each into subwords, independently of its
neighbours. Subwords are therefore counted once per distinct pre-token in the corpus. Those counts are joined
to the per-document pre-token frequencies and summed. The most frequent pre-tokens, which would be hot keys, are
looked up in a broadcast table during the scan, and only the rare ones are shuffled.

The scans don't call the tokenizer. They split the bytes only at guaranteed pre-token boundaries and apply no
normalization. A chunk that still contains several pre-tokens, such as ``1984``, is counted as a whole.
"""

import json
import os
import string
from collections.abc import Iterator
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillhouse.llm.arrays import (
    make_byte_mask,
    flatten_bytes,
    make_list_array,
    offsets_to_segment_ids,
    make_struct_array,
    make_text_udf,
)
from tillhouse.llm.rows import text_or_empty
from tillhouse.sources.scratch import materialize

# Larger slices contain more repeated pre-tokens, so fewer are emitted after deduplication.
_SLICE_BYTES = 8 << 20

# UTF-8 lead bytes of control and whitespace characters.
_WHITESPACE_LEAD_BYTES = bytes(range(33)) + b"\xc2\xe1\xe2\xe3"

# Two-byte UTF-8 characters, including accented Latin, Greek, Cyrillic and Arabic letters.
_TWO_BYTE_CHARS = [chr(code_point) for code_point in range(0x80, 0x800)]


class _TextSplitter:
    """Splits texts before each word's leading space, between words and trailing punctuation, and at line ends."""

    def __init__(self, tokenizer: Tokenizer):
        def pre_tokenize(text: str) -> list[str]:
            normalized = (
                tokenizer.normalizer.normalize_str(text)
                if tokenizer.normalizer
                else text
            )
            return [
                pre_token
                for pre_token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
            ]

        def splits_between(left: str, right: str) -> bool:
            return pre_tokenize(left + right) == pre_tokenize(left) + pre_tokenize(
                right
            )

        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._is_cut = np.zeros((256, 256), bool)
        word_ends = product(string.ascii_letters, string.punctuation + "\n")
        for left, right in [*word_ends, *product(string.punctuation, "\n")]:
            self._is_cut[ord(left), ord(right)] = splits_between(
                left, right
            ) and right not in "".join(added_tokens)
        self._starts_word = ~make_byte_mask(
            _WHITESPACE_LEAD_BYTES + bytes(token.encode()[0] for token in added_tokens)
        )
        self._is_wide_letter = np.zeros((256, 256), bool)
        for letter in filter(str.isalpha, _TWO_BYTE_CHARS):
            self._is_wide_letter[tuple(letter.encode())] = splits_between(letter, ".")

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the distinct pre-tokens, and the text index and pre-token index of each occurrence."""
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[spaces] = self._starts_word[data[spaces + 1]]
        candidates = np.flatnonzero((data[2:] < ord("A")) & (data[2:] != ord(" "))) + 2
        prev_bytes = np.where(
            self._is_wide_letter[data[candidates - 2], data[candidates - 1]],
            ord("a"),
            data[candidates - 1],
        )
        is_boundary[candidates] = self._is_cut[prev_bytes, data[candidates]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        occurrences = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        encoded = occurrences.dictionary_encode()
        return (
            encoded.dictionary.cast(pa.string()),
            offsets_to_segment_ids(np.searchsorted(boundaries, offsets)),
            encoded.indices.to_numpy(),
        )


def _load_tokenizer_definition(tokenizer_path: str) -> str:
    """Read a tokenizer's JSON definition, raising ``ValueError`` if counting by pre-token would be inexact."""
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    steps = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    splits_words = any(
        step.get("type") == "Split" or step.get("use_regex") for step in steps
    )
    is_context_dependent = any(
        token[flag]
        for token in config["added_tokens"]
        for flag in ("lstrip", "rstrip", "single_word")
    )
    if (
        not splits_words
        or is_context_dependent
        or any(step.get("add_prefix_space") for step in steps)
    ):
        raise ValueError(
            f"{tokenizer_path} doesn't cut texts into pre-tokens that stand on their own"
        )
    return definition


def _count_pieces_per_pre_token(
    documents: DataFrame, splitter: _TextSplitter, definition_bc: Broadcast
) -> DataFrame:
    """Return each distinct ``pre_token`` with its corpus frequency (``uses``) and subword count (``pieces``)."""

    def count_pre_tokens(texts: pa.Array) -> pa.Array:
        pre_tokens, _, pre_token_ids = splitter.cut(texts)
        counts = make_struct_array(
            pre_token=pre_tokens,
            uses=np.bincount(pre_token_ids, minlength=len(pre_tokens)),
        )
        return make_list_array(
            np.arange(len(counts)) * len(texts) // max(len(counts), 1),
            len(texts),
            counts,
        )

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(definition_bc.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in batches:
            encoded = tokenizer.encode_batch_fast(
                batch["pre_token"].to_pylist(), add_special_tokens=False
            )
            yield batch.append_column(
                "pieces", pa.array(list(map(len, encoded)), pa.int64())
            )

    count_udf = make_text_udf(
        count_pre_tokens, "array<struct<pre_token: string, uses: long>>", _SLICE_BYTES
    )
    vocabulary = (
        documents.select(F.inline(count_udf("text")))
        .groupBy("pre_token")
        .agg(F.sum("uses").alias("uses"))
    )
    return materialize(
        vocabulary.mapInArrow(count_pieces, "pre_token string, uses long, pieces long")
    )


def _select_most_frequent_pre_tokens(counts: DataFrame, limit_bytes: int) -> pa.Table:
    """Select the most frequent pre-tokens that fit in ``limit_bytes``, using a log-scale histogram of uses per byte."""
    bucket = F.floor(F.log(1.1, F.col("uses") / (F.octet_length("pre_token") + 12)))
    bucket_sizes = counts.groupBy(bucket.alias("level")).agg(
        F.sum(F.octet_length("pre_token") + 12)
    )
    histogram = sorted(bucket_sizes.collect(), reverse=True)
    cumulative_bytes = accumulate(size for _, size in histogram)
    selected_buckets = [
        row.level
        for row, total in zip(histogram, cumulative_bytes)
        if total <= limit_bytes
    ]
    return (
        counts.filter(bucket.isin(selected_buckets))
        .select("pre_token", "pieces")
        .toArrow()
    )


def count_tokens(
    documents: DataFrame, tokenizer_path: str, broadcast_bytes: int = 16 << 20
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, using the ``tokenizers`` file at ``tokenizer_path``.

    The count matches encoding ``text`` without added special tokens, truncation or padding. A special token's
    literal string inside a text counts as that token. ``broadcast_bytes`` limits the size of the broadcast table
    of frequent pre-tokens and has no effect on the result.

    Null or empty texts have zero bytes and tokens, and long texts are counted in full. Every row gets its own
    count, even if its id is null or duplicated. Empty input returns no rows. Other columns are ignored.
    """
    sc = documents.sparkSession.sparkContext
    definition_bc = sc.broadcast(_load_tokenizer_definition(tokenizer_path))
    splitter = _TextSplitter(Tokenizer.from_str(definition_bc.value))
    counts = _count_pieces_per_pre_token(documents, splitter, definition_bc)
    frequent_bc = sc.broadcast(
        _select_most_frequent_pre_tokens(counts, broadcast_bytes)
    )

    def compute_partial_counts(texts: pa.Array) -> pa.Array:
        """Return each text's token count from frequent pre-tokens, and the frequency of each rare pre-token."""
        pre_tokens, row_ids, pre_token_ids = splitter.cut(texts)
        piece_counts = np.full(len(pre_tokens) + 1, -1)
        piece_counts[
            pc.index_in(frequent_bc.value["pre_token"], pre_tokens).fill_null(-1)
        ] = frequent_bc.value["pieces"]
        is_rare = piece_counts[pre_token_ids] < 0
        packed_keys, frequencies = np.unique(
            row_ids[is_rare] << 32 | pre_token_ids[is_rare], return_counts=True
        )
        rare_counts = make_struct_array(
            pre_token=pre_tokens.take(packed_keys & 0xFFFFFFFF), frequency=frequencies
        )
        token_counts = np.bincount(
            row_ids, piece_counts.clip(min=0)[pre_token_ids], len(texts)
        ).astype(np.int64)
        return make_struct_array(
            common_tokens=token_counts,
            rare=make_list_array(packed_keys >> 32, len(texts), rare_counts),
        )

    schema = (
        "common_tokens long, rare array<struct<pre_token: string, frequency: long>>"
    )
    partial_counts = make_text_udf(compute_partial_counts, schema, _SLICE_BYTES)("text")
    n_bytes = F.octet_length(text_or_empty()).cast("long").alias("n_bytes")
    scanned = documents.select("doc_id", n_bytes, partial_counts.alias("found"))
    scanned = materialize(
        scanned.select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "n_bytes", "found.*"
        )
    )

    rare_pre_tokens = scanned.select("row", F.inline("rare")).join(
        counts.hint("merge"), "pre_token"
    )
    rare_totals = rare_pre_tokens.groupBy("row").agg(
        F.sum(F.col("frequency") * F.col("pieces")).alias("rare_tokens")
    )
    n_tokens = F.col("common_tokens") + F.zeroifnull("rare_tokens")
    return scanned.join(rare_totals, "row", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )
