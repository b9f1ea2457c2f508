"""Null-safe and skew-aware joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.skew import build_hot_key_predicate
from tillhouse.session import shuffle_partitions
from tillhouse.sources.scratch import materialize_with_size

BROADCAST_BYTES_SETTING = "spark.tillhouse.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the shared ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def join_salted(
    facts: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    is_hot: Column | None = None,
) -> DataFrame:
    """Run a salted :func:`join_null_safe` against a lookup with few rows per key. Supports inner and left join types.

    Fact rows with a hot key are distributed across all tasks by a row hash, and the matching lookup rows
    are replicated for each salt. Unlike a random salt, the hash is deterministic across task retries.
    Identical rows get the same salt, so the facts should be distinct or include an id.

    Pass ``is_hot``, a predicate on the join keys, to skip the scan of the facts that detects hot keys.
    """
    if is_hot is None:
        is_hot = build_hot_key_predicate(facts, keys)
    num_salts = 4 * shuffle_partitions(facts.sparkSession)
    salted = facts.withColumn(
        "_salt",
        F.when(is_hot, F.pmod(F.hash(*facts.columns), F.lit(num_salts))).otherwise(0),
    )
    replicated = lookup_df.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )
    return join_null_safe(salted, replicated, [*keys, "_salt"], how).drop("_salt")


class Lookup:
    """A materialized lookup table with one or a few rows per key, whose size determines the join strategy.

    Up to ``spark.tillhouse.broadcastBytes`` (uncompressed), it is broadcast to avoid shuffling the fact
    table. Larger lookups use a salted join: shuffle hash if the size per partition is within the same
    limit, and sort-merge otherwise.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        max_bytes = int(
            df.sparkSession.conf.get(
                BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
            )
        )
        self.keys = list(keys)
        self.rows, size_bytes = materialize_with_size(df)
        self.is_small = size_bytes <= max_bytes
        self._strategy = (
            "shuffle_hash"
            if size_bytes <= max_bytes * shuffle_partitions(df.sparkSession)
            else "merge"
        )

    def attach(
        self,
        facts: DataFrame,
        how: str = "left",
        is_hot: Column | None = None,
        **aliases: str,
    ) -> DataFrame:
        """Null-safe join the lookup to ``facts``. Extra keyword arguments rename lookup columns before the join."""
        lookup_df = self.rows.toDF(
            *[aliases.get(name, name) for name in self.rows.columns]
        )
        keys = [aliases.get(key, key) for key in self.keys]
        if self.is_small:
            return join_null_safe(facts, F.broadcast(lookup_df), keys, how)
        return join_salted(facts, lookup_df.hint(self._strategy), keys, how, is_hot)
