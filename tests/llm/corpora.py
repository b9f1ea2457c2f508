"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

_SYLLABLES = (
    "an",
    "be",
    "co",
    "du",
    "el",
    "fi",
    "go",
    "hu",
    "in",
    "ja",
    "ké",
    "lo",
    "mü",
    "no",
    "or",
    "st",
)


def generate_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(rng: random.Random, num_sentences: int) -> str:
    return " ".join(
        " ".join(generate_words(rng, rng.randint(4, 14))).capitalize() + "."
        for _ in range(num_sentences)
    )


def replace_random_words(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` randomly chosen words replaced."""
    replacements = dict(
        zip(rng.sample(range(len(words)), num_edits), generate_words(rng, num_edits))
    )
    return [
        replacements[i] + "x" if i in replacements else word
        for i, word in enumerate(words)
    ]


def documents(
    spark: SparkSession, data: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows."""
    return create_df(spark, "doc_id long, text string", data).coalesce(num_partitions)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that may collide with an operator's own columns, each set to its name as a literal."""
    return df.withColumns({name: F.lit(name) for name in names})


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
