"""Test the generic operators against brute-force reference implementations."""

import math
import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from tests.support import LARGE_DATA_CONF, assert_rows_equal, create_df, sort_rows, rows
from tillhouse.operators.clipping import sigma_clip
from tillhouse.operators.components import connected_components
from tillhouse.operators.dedup import descending, keep_first
from tillhouse.operators.edits import (
    _hash_edit_patterns,
    _find_candidates_with_shared_halves,
    find_one_edit_pairs,
)
from tillhouse.operators.joins import Lookup
from tillhouse.operators.running import (
    RunningAggregate,
    exact_quantiles,
    with_running_aggregates,
)
from tillhouse.operators.skew import HOT_KEY_ROWS_SETTING, build_hot_key_predicate
from tillhouse.session import settings

parametrize_data_sizes = pytest.mark.parametrize(
    "route", [{}, LARGE_DATA_CONF], ids=["small", "huge"]
)


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def test_keep_first_orders_by_code_point_with_nulls_lowest(spark):
    input_df = create_df(
        spark,
        "key string, value string",
        [("a", None), ("a", "\uffee"), ("a", "\U0001f600"), (None, None)],
    )
    assert_rows_equal(
        keep_first(input_df, ["key"], descending(["value"])),
        [("a", "\U0001f600"), (None, None)],
    )


def test_hot_keys_include_null(spark):
    keys_df = create_df(
        spark,
        "key string",
        [("hot",)] * 40 + [(None,)] * 30 + [(str(i),) for i in range(50)],
    )
    with settings(spark, LARGE_DATA_CONF):
        assert_rows_equal(
            keys_df.filter(build_hot_key_predicate(keys_df, ["key"])).distinct(),
            [("hot",), (None,)],
        )


def test_all_keys_above_row_threshold_are_hot(spark):
    keys_df = spark.range(45_000).select(
        (F.col("id") % 1500).cast("string").alias("key")
    )
    with settings(
        spark, {HOT_KEY_ROWS_SETTING: "25", "spark.sql.shuffle.partitions": "200"}
    ):
        assert keys_df.filter(~build_hot_key_predicate(keys_df, ["key"])).isEmpty()


@parametrize_data_sizes
def test_lookup_join_returns_one_row_per_fact(spark, route):
    facts = [
        (key, number)
        for number, key in enumerate(["hot"] * 130 + [None] * 60 + ["rare", "unknown"])
    ]
    entries = {"hot": 1, None: 2, "rare": 3, "unused": 4}
    with settings(spark, route):
        lookup = Lookup(
            create_df(spark, "key string, entry int", entries.items()), ["key"]
        )
        assert lookup.is_small == (not route)
        joined_df = lookup.attach(create_df(spark, "key string, number int", facts))
        assert_rows_equal(
            joined_df, [(key, number, entries.get(key)) for key, number in facts]
        )


def test_lookup_size_check_uses_uncompressed_size(spark):
    compressible_df = spark.range(40_000).withColumn("note", F.repeat(F.lit("x"), 1000))
    assert not Lookup(compressible_df, ["id"]).is_small


@parametrize_data_sizes
def test_running_aggregates_accumulate_across_blocks(spark, route):
    rng = random.Random(1)
    records = [
        (rng.choice(["a", None]), rng.randrange(40), number, rng.randint(-5, number))
        for number in range(700)
    ]
    aggregates = {
        "total": RunningAggregate("sum", "value"),
        "best_before": RunningAggregate("max", "value", "previous"),
    }
    input_df = create_df(spark, "key string, time int, number int, value int", records)

    def compute_expected_row(row):
        preceding_values = [
            other[3]
            for other in records
            if other[0] == row[0] and other[1:3] < row[1:3]
        ]
        return (
            *row,
            sum(preceding_values) + row[3],
            max(preceding_values, default=None),
        )

    with settings(spark, route):
        assert_rows_equal(
            with_running_aggregates(input_df, ["key"], ["time", "number"], aggregates),
            map(compute_expected_row, records),
        )


def test_exact_quantiles_use_nearest_rank(spark):
    rng = random.Random(2)
    records = [
        (size or None, float(rng.randrange(30) ** 3))
        for size in range(12)
        for _ in range(size or 101)
    ]
    actual = exact_quantiles(
        create_df(spark, "key int, value double", records),
        ["key"],
        "value",
        {"q1": 0.25, "q3": 0.75},
    )
    expected = [
        (
            key,
            *[
                sorted(values)[math.ceil(len(values) * quantile) - 1]
                for quantile in (0.25, 0.75)
            ],
        )
        for key, values in group_by_key(records).items()
    ]
    assert_rows_equal(actual, expected)


def sigma_clip_reference(values):
    retained = list(map(Fraction, values))
    while True:
        mean = sum(retained) / len(retained)
        variance = sum((value - mean) ** 2 for value in retained) / len(retained)
        inliers = [value for value in retained if (value - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(retained):
            return (
                len(values),
                len(retained),
                float(mean),
                float(min(retained)),
                float(max(retained)),
            )
        retained = inliers


@parametrize_data_sizes
def test_sigma_clip_matches_exact_reference(spark, route):
    rng = random.Random(3)
    samples = {
        "long tail": [round(rng.lognormvariate(3, 1.2), 2) for _ in range(6000)],
        "within one cell": [
            round(500_000 + rng.expovariate(1), 2) for _ in range(2000)
        ],
        "on the limit": [0.0] * 9 + [10.0],
        "all equal": [0.1] * 30,
        None: [7.0],
    }
    input_df = create_df(
        spark,
        "key string, value double",
        [(key, value) for key, values in samples.items() for value in values],
    )
    with settings(spark, route):
        assert_rows_equal(
            sigma_clip(input_df, "key", "value"),
            [(key, *sigma_clip_reference(values)) for key, values in samples.items()],
        )


def is_one_edit_apart(left, right):
    shorter, longer = sorted([left, right], key=len)
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_one_edit_pairs_are_complete(spark):
    words = [
        "".join(letters)
        for length in range(4)
        for letters in product("aé\U0001f600", repeat=length)
    ]
    records = [(group, word) for group in (1, 2) for word in words[::group]]
    expected = [
        (group, left, right)
        for group, group_words in group_by_key(records).items()
        for left, right in combinations(sorted(group_words), 2)
        if is_one_edit_apart(left, right)
    ]
    pairs = find_one_edit_pairs(
        create_df(spark, "group int, text string", records), "text", ["group"]
    )
    text_cols = ("one.text", "other.text")
    assert_rows_equal(
        pairs.select("one.group", F.least(*text_cols), F.greatest(*text_cols)), expected
    )


@parametrize_data_sizes
def test_single_edit_is_detected_at_every_position(spark, route):
    words, edits = {"abcdefgh", "abcdefghi"}, [("x", 0), ("x", 1), ("", 1)]
    words |= {
        f"{word[:i]}{inserted}{word[i + num_deleted :]}"
        for word in words
        for i in range(10)
        for inserted, num_deleted in edits
    }
    expected = [
        pair for pair in combinations(sorted(words), 2) if is_one_edit_apart(*pair)
    ]
    with settings(spark, route):
        pairs = find_one_edit_pairs(create_df(spark, "text string", zip(words)), "text")
        assert_rows_equal(
            pairs.select(
                F.least("one.text", "other.text"), F.greatest("one.text", "other.text")
            ),
            expected,
        )


def test_edit_patterns_are_hashed_only_for_candidates_with_shared_halves(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=40)) for _ in range(200)]
    input_df = create_df(spark, "text string", zip([*words, f"x{words[0][1:]}"]))
    assert (
        _hash_edit_patterns(
            _find_candidates_with_shared_halves(input_df, "text", []), "text", []
        ).count()
        == 2 * 20
    )


@pytest.mark.parametrize(
    "route, chunk_edges", [({}, 10_000), (LARGE_DATA_CONF, 100)], ids=["small", "huge"]
)
def test_connected_components_handles_chains_stars_and_isolated_nodes(
    spark, route, chunk_edges
):
    node_ids = [str(number) for number in random.Random(4).sample(range(1000), 420)]
    chain = node_ids[:300]
    star = node_ids[300:410]
    pair = node_ids[410:412]
    isolated = node_ids[412:]
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], node) for node in star],
        pair,
        pair[::-1],
        (isolated[0], isolated[0]),
    ]
    with settings(spark, route):
        nodes = create_df(spark, "name string", zip(node_ids))
        actual = connected_components(
            nodes, "name", create_df(spark, "a string, b string", edges), chunk_edges
        )
        components = group_by_key(rows(actual, "component", "name"))
    assert all(component in members for component, members in components.items())
    assert sort_rows(components.values()) == sort_rows(
        [sorted(chain), sorted(star), sorted(pair), *zip(isolated)]
    )
