import random
import re

import numpy as np
import pytest

from tests.llm.corpora import (
    documents,
    get_executed_plan,
    add_conflicting_columns,
    generate_words,
)
from tests.support import create_df, sort_rows, rows
from tillhouse.llm.decontamination import (
    find_contamination,
    find_longest_matches,
    remove_contaminated,
)
from tillhouse.llm.suffix_array import SuffixArray

RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def benchmark(spark, items):
    return create_df(spark, "item_id long, text string", items)


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(doc_id, text, items, window):
    doc_words = split_words(text)
    hits = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        size = min(window, len(item_words))
        ngrams = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        } - {()}
        for i in range(len(doc_words) - size + 1):
            if tuple(doc_words[i : i + size]) in ngrams:
                hits.update(range(i, i + size))
                matched_ids.update([] if item_id is None else [str(item_id)])
    return (
        doc_id,
        len(doc_words),
        len(hits),
        sorted(matched_ids),
        bool(hits) and 20 * len(hits) >= len(doc_words),
    )


def generate_random_text(rng, max_words):
    return "".join(
        rng.choice(["a", "B", "b", "é", "É", "7"]) + rng.choice(" _\n-")
        for _ in range(rng.randint(0, max_words))
    )


def test_suffixes_are_sorted_up_to_their_separator():
    rng = np.random.default_rng(0)
    for symbols in (
        rng.choice(3, 500, p=[0.02, 0.9, 0.08]),
        np.tile([1, 2, 0], 40),
        np.ones(300, int),
        np.zeros(2, int),
    ):
        text = bytes(symbols.tolist())
        order = SuffixArray(np.append(symbols, 0)).order
        suffixes = [text[offset:].split(b"\0")[0] for offset in order]
        assert sorted(order) == list(np.flatnonzero(symbols)) and suffixes == sorted(
            suffixes
        )


@pytest.mark.parametrize(
    "sizes",
    [{}, {"block_bytes": 700, "shard_bytes": 2000}],
    ids=["at once", "in blocks"],
)
def test_contamination_matches_brute_force_on_random_texts(spark, sizes):
    rng = random.Random(10)
    items = [
        (item_id, "a b é " + generate_random_text(rng, 12)) for item_id in range(30)
    ]
    data = [(doc_id, generate_random_text(rng, 150)) for doc_id in range(200)]
    result_df = find_contamination(
        documents(spark, data), benchmark(spark, items), window=5, **sizes
    )
    assert rows(result_df, *RESULT_COLUMNS) == sort_rows(
        brute_force_contamination(*row, items, 5) for row in data
    )


def test_longest_matches_are_exact_and_maximal(spark):
    rng = random.Random(11)
    items = [generate_random_text(rng, 40) for _ in range(20)]
    texts = [generate_random_text(rng, 300) for _ in range(100)]
    corpus = b"|".join(b" %s " % b" ".join(split_words(text)) for text in texts)
    df = documents(spark, enumerate(texts))
    matches = find_longest_matches(
        df, benchmark(spark, enumerate(items)), window=2, shard_bytes=3000
    ).collect()
    assert len(matches) == sum(map(bool, items))
    for match in matches:
        item_words, size = split_words(items[int(match.item_id)]), match.length
        assert (
            item_words[match.item_start :][:size]
            == split_words(texts[match.doc_id])[match.start :][:size]
        )
        assert not any(
            b" %s " % b" ".join(item_words[i : i + size + 1]) in corpus
            for i in range(len(item_words) - size)
        )


def test_contamination_threshold_boundary(spark):
    passage = " ".join(generate_words(random.Random(1), 13))
    data = [
        (1, "x " * 247 + passage.replace("a", "A")),
        (2, "x " * 248 + passage),
        (3, passage.rpartition(" ")[0]),
    ]
    df = add_conflicting_columns(documents(spark, data), "contaminated", "row")
    benchmark_df = benchmark(spark, [(1, passage)])
    assert rows(remove_contaminated(df, benchmark_df)) == rows(df.filter("doc_id > 1"))
    result_df = find_contamination(df, benchmark_df)
    assert result_df.orderBy("doc_id").first().spans == [
        (247, 260)
    ] and "Exchange" not in get_executed_plan(result_df)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    items = [
        (1, None),
        (2, ""),
        (10, "go go"),
        (9, "Go, go!"),
        (9, "stop"),
        (None, "no id"),
        (5, "on " * 50_000),
    ]
    data = [
        (1, None),
        (2, ""),
        (3, "go go go"),
        (3, "go go go"),
        (None, "stop: no id"),
        (4, "on " * 100_000),
        (5, "?"),
    ]
    df = add_conflicting_columns(
        documents(spark, data), "n_hit", "found", "spans", "key"
    )
    expected = sort_rows(brute_force_contamination(*row, items, 13) for row in data)
    assert (
        rows(find_contamination(df, benchmark(spark, items)), *RESULT_COLUMNS)
        == expected
    )
    assert remove_contaminated(df, benchmark(spark, [])).count() == len(data)
    assert (
        find_contamination(documents(spark, []), benchmark(spark, items)).collect()
        == []
    )
