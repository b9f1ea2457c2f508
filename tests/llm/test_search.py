import numpy as np
import pytest

from tests.llm.corpora import add_conflicting_columns
from tests.support import create_df, sort_rows, rows
from tillhouse.llm.cover_tree import CoverTree, DualTreeSearch
from tillhouse.llm.search import quantize, find_top_inner_products


def vectors(spark, values):
    return create_df(spark, "vec_id long, vector array<long>", values)


def brute_force_top_k(queries, data, k):
    for query_id, query in queries:
        candidates = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in data
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(candidates[:k], 1)
        )


def generate_clustered_vectors(count, dim, spread):
    rng = np.random.default_rng(6)
    centres = rng.integers(-300, 300, (40, dim))
    return centres[rng.integers(0, 40, count)] + rng.integers(0, spread, (count, dim))


def test_nodes_cover_their_points_and_children_partition_them():
    tree = CoverTree(generate_clustered_vectors(2000, 5, 20))
    for node in np.flatnonzero(tree.size > 1)[:, None]:
        members = tree.members(node)
        children = tree.children(node)
        assert (
            np.linalg.norm(
                tree.points[members] - tree.points[tree.centre[node]], axis=1
            ).max()
            == tree.radius[node]
        )
        assert list(tree.members(children)) == list(members) and len(children) > 1


@pytest.mark.parametrize(
    ("width", "spread", "most_scored"),
    [(16, 8, 0.25), (3, 1, 0.5), (64, 5000, 1), (1, 9, 1)],
)
def test_dual_tree_search_is_exact_and_prunes_clustered_data(
    width, spread, most_scored
):
    data = generate_clustered_vectors(4000, width, spread)
    ids = np.random.default_rng(1).permutation(4000)
    search = DualTreeSearch(CoverTree(data[:1500]), ids[:1500], CoverTree(data), ids, 7)
    scores = (data[:1500] @ data.T)[:, np.argsort(ids)]
    scores[np.arange(1500), ids[:1500]] = -(2**62)
    top_ids = np.argsort(-scores, axis=1, kind="stable")[:, :7]
    assert np.array_equal(search.ids, top_ids) and np.array_equal(
        search.scores, np.take_along_axis(scores, top_ids, 1)
    )
    assert search.scored <= most_scored * scores.size


def test_multi_block_search_handles_ties_and_skew(spark):
    rng = np.random.default_rng(2)
    data = [
        (i, [2, 1, 0, 1] if i % 3 == 0 else rng.integers(-2, 3, 4).tolist())
        for i in range(-50, 400)
    ]
    result_df = find_top_inner_products(
        vectors(spark, data[::7]),
        vectors(spark, data),
        20,
        query_block_rows=25,
        data_block_rows=60,
    )
    assert rows(result_df) == sort_rows(brute_force_top_k(data[::7], data, 20))


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    valid = [
        (1, [1, 2]),
        (2, [3]),
        (3, []),
        (4, [0, 0]),
        (5, [2**31 - 1, 1]),
        (6, [2**31 - 3, 2]),
        (7, [1] * 5000),
    ]
    data = [*valid, (1, [1, 2]), (1, [4, 4])]
    invalid = [(None, [1, 1]), (8, None), (9, [1, None]), (10, [2**40, 0])]
    df = add_conflicting_columns(
        vectors(spark, data + invalid), "score", "rank", "query_block"
    )
    assert rows(find_top_inner_products(df, df, 20)) == sort_rows(
        brute_force_top_k(valid, data, 20)
    )
    assert find_top_inner_products(df, df.limit(0), 3).isEmpty()
    assert find_top_inner_products(df.limit(0), df, 3).isEmpty()


def test_quantize_floors_values_and_nulls_non_finite_or_out_of_range(spark):
    df = create_df(
        spark,
        "embedding array<float>",
        [([0.5, -0.001, float("nan"), float("-inf"), None, 1e30],)],
    )
    assert df.select(quantize("embedding", 64)).first()[0] == [
        32,
        -1,
        None,
        None,
        None,
        None,
    ]
