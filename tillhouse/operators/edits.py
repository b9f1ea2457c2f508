"""Find all string pairs at edit distance 1 without an all-pairs comparison.

Each string is indexed by its wildcard patterns, formed by replacing one character with a wildcard or by
inserting one. Two strings share a pattern if and only if they differ by one substitution, insertion or
deletion. A pattern matches at most one string per character of the alphabet, plus one.

The wildcard falls in one half of the pattern, so matching strings share the other half. The halves serve as
blocking keys, four per string regardless of length, and patterns are only generated for shared halves.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import Lookup
from tillhouse.session import shuffle_partitions
from tillhouse.sources.scratch import materialize


def _is_insertion_half() -> Column:
    """Halves 0 and 1 belong to substitution patterns; 2 and 3 belong to insertion patterns."""
    return F.col("_half") >= 2


def _is_front_half() -> Column:
    return F.col("_half") % 2 == 0


def _front_half_length(text_col: str) -> Column:
    """Return the length of the pattern's front half."""
    return F.shiftright(F.length(text_col) + _is_insertion_half().cast("int"), 1)


def _find_candidates_with_shared_halves(
    df: DataFrame, text_col: str, within: Sequence[str]
) -> DataFrame:
    """Return the rows that may have a match, with an ``_id`` and the indices of their shared ``_halves``."""
    with_ids = df.dropna(subset=text_col).withColumn(
        "_id", F.xxhash64(*within, text_col)
    )
    num_inserted = _is_insertion_half().cast("int")
    pattern_length = F.length(text_col) + num_inserted
    prefix = F.left(F.col(text_col), _front_half_length(text_col))
    suffix = F.right(F.col(text_col), pattern_length - _front_half_length(text_col))
    key = F.xxhash64(
        *within,
        pattern_length,
        _is_front_half(),
        F.when(_is_front_half(), prefix).otherwise(suffix)
    )
    halves = with_ids.withColumn("_half", F.explode(F.lit([0, 1, 2, 3]))).select(
        key.alias("key"), "_id", "_half"
    )
    # If two strings share a pattern, at least one has the same length as the pattern.
    is_shared = (F.count("*") > 1) & (F.min(num_inserted) == 0)
    shared_keys = Lookup(
        halves.groupBy("key")
        .agg(is_shared.alias("is_shared"))
        .filter("is_shared")
        .select("key"),
        ["key"],
    )
    halves_by_id = (
        shared_keys.attach(halves, "left_semi")
        .groupBy("_id")
        .agg(F.collect_list("_half").alias("_halves"))
    )
    return with_ids.join(halves_by_id, "_id")


def _hash_edit_patterns(
    candidates: DataFrame, text_col: str, within: Sequence[str]
) -> DataFrame:
    """Return the ``pattern`` hash and row ``_id`` for each pattern that leaves one of the ``_halves`` intact."""
    num_inserted = _is_insertion_half().cast("int")
    positions = F.sequence(
        F.lit(0), F.greatest(F.length(text_col) + num_inserted - 1, F.lit(0))
    )
    patterns = candidates.withColumn("_half", F.explode("_halves")).withColumn(
        "_blank", F.explode(positions)
    )
    wildcard_pos = F.col("_blank")
    patterns = patterns.filter(
        ((wildcard_pos >= _front_half_length(text_col)) == _is_front_half())
        & (wildcard_pos < F.length(text_col) + num_inserted)
    )
    prefix = F.left(F.col(text_col), wildcard_pos)
    suffix = F.substr(F.col(text_col), wildcard_pos + 2 - num_inserted)
    return patterns.select(F.xxhash64(*within, prefix, suffix).alias("pattern"), "_id")


def find_one_edit_pairs(
    df: DataFrame, text_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Find row pairs that match on ``within`` and whose ``text_col`` values are one code point edit apart.

    Rows must be unique on ``text_col`` and ``within``. Each pair appears once, as the structs ``one`` and ``other``.
    """
    candidates = materialize(_find_candidates_with_shared_halves(df, text_col, within))
    # Repartition explicitly: the cost is quadratic in string length, which Spark can't infer from the input size.
    repartitioned = candidates.repartition(shuffle_partitions(df.sparkSession), "_id")
    patterns = _hash_edit_patterns(repartitioned, text_col, within).hint("merge")

    # The self-join shuffles only hashes. Full rows are joined back and verified for the few matching pairs.
    id_pairs = (
        patterns.toDF("pattern", "one_id")
        .join(patterns.toDF("pattern", "other_id"), "pattern")
        .filter(F.col("one_id") < F.col("other_id"))
        .select("one_id", "other_id")
        .distinct()
    )
    records = candidates.select("_id", F.struct(*df.columns))
    pairs = id_pairs.join(records.toDF("one_id", "one"), "one_id").join(
        records.toDF("other_id", "other"), "other_id"
    )
    for column in within:
        pairs = pairs.filter(F.col("one")[column] == F.col("other")[column])
    return pairs.filter(
        F.levenshtein(F.col("one")[text_col], F.col("other")[text_col], 1) == 1
    ).select("one", "other")
