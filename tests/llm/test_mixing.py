import random
from collections import Counter
from itertools import accumulate

import pytest

from tests.llm.corpora import add_conflicting_columns
from tests.support import LARGE_DATA_CONF, create_df, rows
from tillhouse.llm.mixing import SourceMix
from tillhouse.session import settings

SCHEMA = "doc_id long, source string, text string"


def generate_corpus() -> list[tuple]:
    rng = random.Random(1)
    sources = ["a"] * 30 + ["b"] * 400 + ["c"] * 300 + ["Z"] * 200 + [None] * 100
    return [
        (doc_id, source, "w " * rng.randint(1, 30))
        for doc_id, source in enumerate(sources)
    ]


def compute_expected_targets(sizes: dict, weights: dict, budget: float) -> dict:
    """Allocate the budget by weight, capping each source at twice its size and redistributing the excess."""
    targets = {
        source: budget * weights[source] / sum(weights.values()) for source in weights
    }
    capped = {
        source: 2 * sizes[source]
        for source in weights
        if targets[source] > 2 * sizes[source]
    }
    remaining_weights = {
        source: weight for source, weight in weights.items() if source not in capped
    }
    return (
        capped
        | compute_expected_targets(
            sizes, remaining_weights, budget - sum(capped.values())
        )
        if capped
        else targets
    )


def test_weighted_fair_queuing_meets_source_targets(spark):
    data = generate_corpus()
    mix = SourceMix(
        create_df(spark, SCHEMA, data), (5, 2, 1), budget_share=1.5, epochs=2
    )
    sizes, sampled_sizes = Counter(), Counter()
    for _, source, text in data:
        sizes[source] += len(text.split())
    weights = {"Z": 5, "a": 2, "b": 1, "c": 5, None: 2}
    targets = compute_expected_targets(sizes, weights, 1.5 * sizes.total())
    assert targets["a"] == 2 * sizes["a"] and targets["b"] < sizes["b"]

    for share in mix.shares().collect():
        assert (share.source_size, share.target) == (
            sizes[share.source],
            pytest.approx(targets[share.source]),
        )
        assert share.taken == share.size * share.copies <= 2 * share.size
        sampled_sizes[share.source] += share.taken
    assert all(abs(sampled_sizes[source] - targets[source]) <= 30 for source in sizes)

    schedule = mix.schedule.orderBy("served").collect()
    cumulative_sizes = Counter()
    assert [entry.served for entry in schedule] == list(
        accumulate(entry.size for entry in schedule)
    )
    assert [entry.finish for entry in schedule] == sorted(
        entry.finish for entry in schedule
    )
    assert mix.budget - 30 < schedule[-1].served == sampled_sizes.total() <= mix.budget
    for entry in schedule:
        cumulative_sizes[entry.source] += entry.size
        assert entry.finish == cumulative_sizes[entry.source] / weights[entry.source]


def test_applied_mix_matches_shares_regardless_of_row_order_or_query_plan(spark):
    df = create_df(spark, SCHEMA, generate_corpus())
    copies = dict(rows(SourceMix(df, (5, 2, 1), 1.2, 2).shares(), "doc_id", "copies"))
    with settings(spark, LARGE_DATA_CONF):
        mixed_df = SourceMix(
            create_df(spark, SCHEMA, generate_corpus()[::-1]).repartition(5),
            (5, 2, 1),
            1.2,
            2,
        ).apply(df)
        assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(copies)
    assert set(copies.values()) == {0, 1, 2}


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    data = [
        (1, "a", None),
        (2, "a", ""),
        (None, None, "x\ty\u00a0z"),
        (3, "a", "w " * 200_000),
        (5, "unweighted", "w"),
    ]
    data += [(4, "a", "same words")] * 2
    df = add_conflicting_columns(
        create_df(spark, SCHEMA, data), "size", "weight", "ticket", "row", "last_turn"
    )
    mix = SourceMix(df, {"a": 1, None: 1}, budget_share=3, epochs=2)
    assert rows(mix.shares(), "doc_id", "size", "copies") == [
        (1, 0, 2),
        (2, 0, 2),
        (3, 200_000, 2),
        (4, 2, 2),
        (4, 2, 2),
        (5, 1, 0),
        (None, 2, 2),
    ]
    assert rows(mix.apply(df)) == rows(df.union(df).filter("doc_id IS DISTINCT FROM 5"))


def test_handles_empty_input(spark):
    df = create_df(spark, SCHEMA, [])
    mix = SourceMix(df, (1,))
    assert mix.shares().isEmpty() and mix.apply(df).isEmpty()


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError):
        SourceMix(create_df(spark, SCHEMA, []), {"a": -1})
