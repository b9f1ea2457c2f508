"""Choose shuffle partition counts based on row counts."""

import math

from pyspark.sql import DataFrame

from tillhouse.session import shuffle_partitions

TASK_ROWS_SETTING = "spark.tillhouse.taskRows"
DEFAULT_TASK_ROWS = 250_000


def _count_required_partitions(df: DataFrame) -> int:
    return math.ceil(
        df.count()
        / int(df.sparkSession.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )


def choose_shuffle_partitions(df: DataFrame) -> int:
    """A task for every ``spark.tillhouse.taskRows`` of the table, and no fewer than the session gives a shuffle."""
    return max(_count_required_partitions(df), shuffle_partitions(df.sparkSession))


def repartition_by_keys(df: DataFrame, source_df: DataFrame, *keys: str) -> DataFrame:
    """Shuffle ``rows`` by ``keys``, with a task for every ``spark.tillhouse.taskRows`` of the ``table`` they stem from.

    Spark never adds tasks to a grouping, and merges them by their compressed size. That says little about the
    memory it takes to sort many short rows.
    """
    return df.repartition(
        max(
            _count_required_partitions(source_df),
            df.sparkSession.sparkContext.defaultParallelism,
        ),
        *keys,
    )
