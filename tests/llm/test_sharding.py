from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import documents, add_conflicting_columns
from tests.support import LARGE_DATA_CONF, rows
from tillhouse.llm.sharding import assign_shards, shard_for_key, write_shards
from tillhouse.session import settings


def assert_contiguous_slots(sharded_df):
    slots_by_shard = defaultdict(list)
    for shard, slot in rows(sharded_df, "shard", "slot"):
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    counts = dict(
        rows(spark.range(80_000).groupBy(shard_for_key("id", [1, 0, 3, 4])).count())
    )
    assert counts == {
        shard: pytest.approx(size, rel=0.04)
        for shard, size in {0: 10_000, 2: 30_000, 3: 40_000}.items()
    }


def test_resharding_moves_keys_only_to_added_or_from_removed_shard(spark):
    layouts = [[1] * 10, [1] * 11, [1, 1, 0] + [1] * 7]
    moves = Counter(
        rows(
            spark.range(22_000).select(
                *[shard_for_key("id", weights) for weights in layouts]
            )
        )
    )
    assert all(
        after_add in (shard, 10) and (after_remove == shard) == (shard != 2)
        for shard, after_add, after_remove in moves
    )
    assert sum(
        count for (_, after_add, _), count in moves.items() if after_add == 10
    ) == pytest.approx(2000, rel=0.1)


def test_slots_are_contiguous_and_deterministic_across_plans(spark):
    values = [(i, f"text {i}") for i in range(2000)]
    sharded_df = assign_shards(documents(spark, values), [1, 2, 1])
    assert_contiguous_slots(sharded_df)
    with settings(spark, LARGE_DATA_CONF):
        assert rows(
            assign_shards(documents(spark, values[::-1]).repartition(7), [1, 2, 1])
        ) == rows(sharded_df)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    values = (
        [(None, f"text {i}") for i in range(50)]
        + [(7, "same")] * 50
        + [(8, None), (9, ""), (10, "x" * 10**6)]
    )
    df = add_conflicting_columns(
        documents(spark, values),
        "row",
        "piece",
        "draw",
        "key",
        "count",
        "Shard",
        "slot",
    )
    sharded_df = assign_shards(df, [1] * 4, ties=["text"])
    assert rows(sharded_df.drop("shard", "slot")) == rows(df.drop("shard", "slot"))
    assert sharded_df.select("doc_id", "shard").distinct().count() == 5
    assert_contiguous_slots(sharded_df)
    assert assign_shards(documents(spark, []), [1]).isEmpty()


def test_written_shards_are_in_slot_order(spark, tmp_path):
    sharded_df = assign_shards(
        documents(spark, [(i, "text") for i in range(100)]), [1, 1]
    )
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=20)
    (file,) = (tmp_path / "shards/shard=1/part=1").glob("*.parquet")
    assert pq.read_table(file)["slot"].to_pylist() == list(range(20, 40))
    assert rows(
        spark.read.parquet(str(tmp_path / "shards")), *sharded_df.columns
    ) == rows(sharded_df)
