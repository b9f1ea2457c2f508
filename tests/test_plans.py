"""Test the physical plan properties that determine job performance on a cluster."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from tests.support import LARGE_DATA_CONF, get_data_dir
from tillhouse import catalog
from tillhouse.analytics import customers, timelines
from tillhouse.plans import gold
from tillhouse.quality import duplicates
from tillhouse.session import settings
from tillhouse.sources import tables


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans() -> Iterator[list[str]]:
    plans, write_files = [], tables.write_files

    def record_and_write(df, *args):
        plans.append(get_executed_plan(df))
        return write_files(df, *args)

    with patch.object(tables, "write_files", record_and_write):
        yield plans


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("silver_profile_load", 1),
        ("silver_transactions_load", 1),
        ("silver_latest_transaction_per_customer", 1),
        ("silver_transactions_all_copies", 0),
        ("transactions_upsert", 1),
    ],
)
def test_load_scans_once_and_deduplicates_before_shuffle(spark, name, shuffles):
    with written_plans() as plans:
        catalog.queries()[name](spark, get_data_dir("sf0.001"))
    (plan,) = plans
    assert plan.count("FileScan") == plan.count("split(") == 1
    assert (
        plan.count("Exchange")
        == len(re.findall(r"WindowGroupLimit .* Partial", plan))
        == shuffles
    )
    assert "Python" not in plan


def test_totals_use_column_pruning_and_partial_aggregation(spark):
    with written_plans() as plans:
        catalog.queries()["gold_total_by_category"](spark, get_data_dir("sf0.001"))
    assert "ReadSchema: struct<amount:double,category:string>" in plans[0]
    assert "partial_sum" in plans[0]


def test_anomaly_scoring_scans_transactions_twice(spark):
    plans = []
    write = DataFrameWriter.parquet
    take = DataFrame.take
    with (
        patch.object(
            DataFrameWriter,
            "parquet",
            lambda writer, path: (
                plans.append(get_executed_plan(writer._df)),
                write(writer, path),
            ),
        ),
        patch.object(
            DataFrame,
            "take",
            lambda df, count: plans.append(get_executed_plan(df)) or take(df, count),
        ),
        settings(spark, LARGE_DATA_CONF),
    ):
        plans.append(
            get_executed_plan(
                catalog.queries()["transaction_anomaly_scores"](
                    spark, get_data_dir("sf0.001")
                )
            )
        )
    assert "".join(plans).count("stored_transactions") == 2


def test_merged_table_read_filters_keys_before_shuffle(spark, target):
    table = tables.Table(spark, target)
    for _ in range(2):
        table.merge(spark.range(1000), ["id"])
    after_shuffle, _, before_shuffle = get_executed_plan(
        table.read(among=spark.range(3))
    ).partition("Exchange hashpartitioning")
    assert "Join" not in after_shuffle
    assert before_shuffle.count("BroadcastHashJoin") == 2


@pytest.fixture(params=[30, 0], ids=["over days", "in one second"])
def lopsided(request, spark):
    """Return skewed profiles and transactions, with one customer accounting for a third of the rows in each."""
    customer_id_expr = "if(id % 3 = 0, 'hot', cast(id % 2000 AS string)) AS customer_id"
    base_df = spark.range(30_000, numPartitions=8)
    profiles = base_df.selectExpr(
        customer_id_expr, "from_unixtime(id * 600, 'yyyy-MM-dd') AS signup_date", "id"
    )
    profile_cols = dict.fromkeys(
        ["first_name", "last_name", "email", "year", "month", "day"], F.md5(F.hex("id"))
    )
    transactions = base_df.selectExpr(
        "cast(id AS string) AS transaction_id",
        customer_id_expr,
        f"cast(timestamp_seconds(id * {request.param}) AS string) AS transaction_date",
        "5d AS amount",
        "'Books' AS category",
    )
    return profiles.withColumns(profile_cols).drop("id"), transactions


ROW_LEVEL_REPORTS = {
    "running spend": lambda profiles, transactions: timelines.compute_running_spend(
        transactions
    ),
    "profile as of": timelines.profiles_as_of,
    "transaction detail": customers.transaction_detail,
    "double charges": lambda profiles, transactions: duplicates.find_double_charges(
        transactions
    ),
}


@pytest.mark.parametrize("name", ROW_LEVEL_REPORTS)
def test_hot_key_is_distributed_across_partitions(spark, lopsided, name):
    with settings(spark, LARGE_DATA_CONF):
        result_pdf = (
            ROW_LEVEL_REPORTS[name](*lopsided)
            .withColumn("task", F.spark_partition_id())
            .toPandas()
        )
    assert (
        result_pdf[result_pdf.customer_id == "hot"]
        .task.value_counts(normalize=True)
        .max()
        < 0.3
    )


def test_sorting_tied_totals_avoids_partition_skew(spark, lopsided, target):
    profiles, transactions = lopsided
    profiles.createOrReplaceTempView("profiles")
    transactions.limit(0).createOrReplaceTempView("nothing_bought")
    with settings(spark, LARGE_DATA_CONF):
        report = gold.publish_spending(spark, "profiles", "nothing_bought", target)
        partition_ids = (
            report.select(F.spark_partition_id().alias("task")).toPandas().task
        )
    assert partition_ids.value_counts(normalize=True).max() < 0.3


def test_aqe_skew_join_handles_customer_with_many_profile_versions(spark, lopsided):
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, LARGE_DATA_CONF | skew_join_conf):
        report = gold.customer_spending(*lopsided)
        report.collect()
    assert "skew=true" in get_executed_plan(report)
