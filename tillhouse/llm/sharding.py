"""Sharding by weighted rendezvous hashing.

A shard's score for a record is its weight divided by an exponential variate derived from the record key and the
shard index. The record goes to the highest-scoring shard, with probability proportional to its weight. Adding,
reweighting or disabling a shard does not affect the other scores, so records move only into or out of that shard.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.text import as_column
from tillhouse.llm.rows import packed, unpack_columns
from tillhouse.operators.joins import Lookup
from tillhouse.session import shuffle_partitions

# Slots are assigned in this many chunks per task to balance the load across tasks.
_CHUNKS_PER_TASK = 16


def shard_for_key(key: Column | str, weights: Sequence[float], seed: int = 0) -> Column:
    """Return the index in ``weights`` of the shard assigned to ``key``. A weight of 0 disables a shard.

    Keys are hashed as strings, so widening from int to long does not change assignments.
    """
    if not any(weights) or min(weights) < 0:
        raise ValueError("shard weights can't be negative, and one must be positive")

    def score_shard(weight: Column, shard: Column) -> Column:
        bits = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), as_column(key).cast("string"), shard), 12
        )
        return F.struct(
            (weight / -F.log((bits + 0.5) / 2**52)).alias("bid"), shard.alias("shard")
        )

    return F.array_max(
        F.transform(F.lit([float(weight) for weight in weights]), score_shard)
    )["shard"]


def assign_shards(
    df: DataFrame,
    weights: Sequence[float],
    key: str = "doc_id",
    ties: Sequence[str] = (),
    seed: int = 0,
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous 0-based row index within the shard in seeded random order.

    Rows are shuffled once. Slots are assigned in chunks, each offset by the row count of the preceding chunks,
    so a shard does not have to fit in a single task.

    Rows with the same key, including null, go to the same shard and get distinct slots. The ``ties`` columns break
    ties between them and spread them across chunks. Other columns have no effect, so texts may be null, empty or
    long. Empty input gives empty output. Existing ``shard`` and ``slot`` columns are replaced.
    """
    chunks_per_shard = max(
        1, _CHUNKS_PER_TASK * shuffle_partitions(df.sparkSession) // len(weights)
    )
    hashed = packed(
        df,
        shard=shard_for_key(key, weights, seed),
        draw=F.xxhash64(F.lit(seed), key, *ties),
        key=key,
    )
    hashed = hashed.withColumn("piece", F.pmod("draw", F.lit(chunks_per_shard)))

    preceding_chunks = (
        Window.partitionBy("shard")
        .orderBy("piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunk_sizes = hashed.groupBy("shard", "piece").count()
    first_slot = F.zeroifnull(F.sum("count").over(preceding_chunks)).alias("first_slot")
    chunk_offsets = Lookup(
        chunk_sizes.select("shard", "piece", first_slot), ["shard", "piece"]
    )

    row_index = (
        F.row_number().over(Window.partitionBy("shard", "piece").orderBy("draw", "key"))
        - 1
    )
    with_slots = chunk_offsets.attach(hashed, is_hot=F.lit(False)).withColumn(
        "slot", F.col("first_slot") + row_index
    )
    return unpack_columns(with_slots, "shard", "slot")


def write_shards(
    sharded: DataFrame, output_path: str, rows_per_file: int = 100_000
) -> None:
    """Write the result of :func:`assign_shards` as Parquet to a new directory, in slot order.

    Slot ``s`` of shard ``n`` goes to the single file in ``shard=n/part=p``, where ``p`` is ``s // rows_per_file``.
    """
    partitioned = sharded.withColumn(
        "part", F.expr(f"slot div {rows_per_file}")
    ).repartition("shard", "part")
    partitioned.sortWithinPartitions("shard", "part", "slot").write.partitionBy(
        "shard", "part"
    ).parquet(output_path)
