import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    documents,
    replace_random_words,
    add_conflicting_columns,
    generate_words,
)
from tests.support import LARGE_DATA_CONF, rows
from tillhouse.llm.bag_minhash import (
    Bags,
    build_shingle_bags,
    compute_signatures,
    weighted_jaccard,
)
from tillhouse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tillhouse.session import settings


def bag(text):
    words = text.lower().split()
    return Counter(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def weighted_jaccard_reference(left, right):
    return (left & right).total() / max((left | right).total(), 1)


def brute_force_clusters(texts):
    bags, labels = list(map(bag, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            labels[a] != labels[b]
            and not bags[a].keys().isdisjoint(bags[b])
            and weighted_jaccard_reference(bags[a], bags[b]) >= 0.8
        ):
            labels_to_merge = labels[a], labels[b]
            labels = [
                min(labels_to_merge) if label in labels_to_merge else label
                for label in labels
            ]
    return dict(enumerate(labels))


def generate_edge_case_texts():
    """Generate borderline duplicates, a transitive chain, shared boilerplate, a hot key and unrelated texts."""
    rng = random.Random(7)
    base = generate_words(rng, 150)
    boilerplate = generate_words(rng, 100)
    chain = [generate_words(rng, 120)]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 2))
    texts = chain + [
        replace_random_words(rng, base, rng.randint(1, 4)) for _ in range(120)
    ]
    texts += [boilerplate + generate_words(rng, rng.randint(5, 45)) for _ in range(100)]
    for _ in range(3):
        variant = boilerplate + generate_words(rng, 24)
        texts += [replace_random_words(rng, variant, 1) for _ in range(12)]
    texts += [generate_words(rng, 60)] * 150 + [
        generate_words(rng, rng.randint(3, 200)) for _ in range(60)
    ]
    texts += [["la"] * count + ["di"] * 20 for count in (100, 110, 400)]
    rng.shuffle(texts)
    return [" ".join(text) for text in texts]


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ([1] * 300, [1] * 240 + [0] * 60),
        ([5], [7]),
        ([1000, 3, 1], [600, 90, 0]),
        ([1, 2, 3], [3, 2, 1]),
    ],
)
def test_signatures_estimate_weighted_jaccard_without_bias(one, other):
    def build_signatures(weights):
        row, element = np.nonzero(np.tile(weights, (200, 1)))
        return compute_signatures(
            Bags(
                200,
                row,
                (1000 * row + element).astype(np.uint64),
                np.array(weights)[element],
            ),
            160,
        )

    expected = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    estimates = (build_signatures(one) == build_signatures(other)).mean(axis=1)
    expected_std = np.sqrt(expected * (1 - expected) / 160)
    assert estimates.mean() == pytest.approx(
        expected, abs=4 * expected_std / np.sqrt(200)
    )
    assert estimates.std() == pytest.approx(expected_std, rel=0.2)


def test_bags_and_signatures_are_independent_of_adjacent_rows():
    texts = ["", "One two", "ONE\ttwo ", *generate_edge_case_texts()[:80]]
    forward, backward = (
        build_shingle_bags(pa.array(batch), 5) for batch in (texts, texts[::-1])
    )
    assert np.array_equal(
        compute_signatures(forward, 160), compute_signatures(backward, 160)[::-1]
    )
    actual = weighted_jaccard(
        build_shingle_bags(pa.array(texts[:-1]), 5),
        build_shingle_bags(pa.array(texts)[1:], 5),
    )
    assert list(actual) == [
        weighted_jaccard_reference(bag(left), bag(right))
        for left, right in zip(texts, texts[1:])
    ]


@pytest.mark.parametrize(
    ("likeness", "route"),
    [
        (SimilarityConfig(), {}),
        (SimilarityConfig(crowded_nodes=3, tile_nodes=4), LARGE_DATA_CONF),
    ],
    ids=["small", "huge"],
)
def test_clusters_match_brute_force(spark, likeness, route):
    texts = generate_edge_case_texts()
    expected = brute_force_clusters(texts)
    cluster_sizes = Counter(expected.values())
    with settings(spark, route):
        results = find_near_duplicates(
            documents(spark, enumerate(texts)), likeness
        ).collect()
    assert {row.doc_id: row.class_id for row in results} == expected
    assert all(row.class_size == cluster_sizes[row.class_id] for row in results)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rng = random.Random(8)
    long_text = generate_words(rng, 100_000)
    boundary_words = generate_words(rng, 14)
    expected = [
        (1, None, 1),
        (2, "", 1),
        (3, " ", 3),
        (4, "same", 4),
        (4, "same", 4),
        (5, "SAME", 4),
        (None, "same", 4),
    ]
    expected += [
        (None, "alone", None),
        (6, " ".join(replace_random_words(rng, long_text, 50)), 6),
        (7, " ".join(long_text), 6),
    ]
    expected += [
        (8, " ".join(boundary_words), 8),
        (9, " ".join(boundary_words[:-2]), 8),
        (10, " ".join(boundary_words[3:]), 10),
    ]
    df = add_conflicting_columns(
        documents(spark, [row[:2] for row in expected]),
        "class_id",
        "digest",
        "node",
        "row",
        "copies",
    )
    assert Counter(
        rows(find_near_duplicates(df), "doc_id", "text", "class_id")
    ) == Counter(expected)
    expected_deduplicated_df = df.filter(
        "doc_id IN (1, 3, 4, 6, 8, 10) OR text = 'alone'"
    ).distinct()
    assert rows(drop_near_duplicates(df)) == rows(expected_deduplicated_df)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
