"""Test that sketches and samples stay within their error bounds of the exact results."""

import math

import pandas as pd
import pytest

from tests.support import get_data_dir, rows, select
from tillhouse.analytics import queries, sketches
from tillhouse.sources import snapshot


@pytest.fixture(params=["shop", "awkward"])
def folder(request, awkward_snapshot):
    return get_data_dir("sf0.1") if request.param == "shop" else awkward_snapshot


def test_approx_active_customers_within_error_bounds(spark, folder):
    expected = select(
        folder,
        """
        SELECT ['month_category', 'month', 'category', 'all'][grouping(month_start, category) + 1] AS level,
               month_start::VARCHAR AS month_start, category, count(*) AS transactions,
               count(DISTINCT customer_id) AS customers
        FROM stored_transaction WHERE date IS NOT NULL AND customer_id <> ''
        GROUP BY CUBE (month_start, category)
        """,
    )
    actual = queries.approx_active_customers(spark, folder)
    actual = actual.withColumn(
        "month_start", actual["month_start"].cast("string")
    ).toPandas()
    merged = expected.merge(
        actual, on=["level", "month_start", "category", "transactions"]
    )
    assert len(merged) == len(expected) == len(actual)
    error = (merged.customers_estimate - merged.customers).abs()
    assert (error <= (0.05 * merged.customers).clip(lower=2)).mean() >= 0.95
    assert (error <= (0.15 * merged.customers).clip(lower=3)).all()


def test_approx_amount_quantiles_within_rank_error(spark, folder):
    amounts_by_category = dict(
        select(
            folder, "SELECT category, list(amount) FROM stored_transactions GROUP BY 1"
        ).to_numpy()
    )
    actual = queries.approx_amount_quantiles(spark, folder).collect()
    assert len(actual) == len(amounts_by_category)
    for row in actual:
        amounts = amounts_by_category[row.category]
        assert (row.transactions, row.min_amount, row.max_amount) == (
            len(amounts),
            amounts.min(),
            amounts.max(),
        )
        for name, quantile in sketches.QUANTILES.items():
            assert row[name] in amounts
            assert (amounts < row[name]).sum() <= (quantile + 0.002) * len(amounts) + 1
            assert (amounts <= row[name]).sum() >= (quantile - 0.002) * len(amounts) - 1


def assert_heavy_hitters(actual, exact_counts):
    total = exact_counts.sum()
    assert set(exact_counts.index[exact_counts > total / 2000]) <= {
        customer for customer, _, _ in actual
    }
    for customer, estimate, total_transactions in actual:
        assert exact_counts[customer] >= total / 4000
        assert abs(estimate - exact_counts[customer]) <= math.ceil(total / 4000)
        assert total_transactions == total


def test_approx_heavy_customers_within_error_bounds(spark, folder):
    exact_counts = select(
        folder, "SELECT customer_id FROM stored_transactions"
    ).customer_id.value_counts()
    assert_heavy_hitters(
        rows(queries.approx_heavy_customers(spark, folder)), exact_counts
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    ids_df = spark.range(600_000).selectExpr(
        "cast(if(id < 60200, id div 301, id) AS string) AS customer_id"
    )
    assert_heavy_hitters(
        rows(sketches.find_heavy_hitters(ids_df)),
        ids_df.toPandas().customer_id.value_counts(),
    )


def test_audit_sample_is_unbiased_and_weighted_by_stratum_size(spark, folder):
    population = select(
        folder, "SELECT transaction_id, category, amount FROM stored_transactions"
    )
    strata = population.groupby("category", dropna=False)
    population["size"] = strata.amount.transform("size")
    for column in ("amount", "transaction_id"):
        population[f"by_{column}"] = (
            strata[column].transform(pd.Series.rank) - 0.5
        ) / population["size"]

    sample = (
        queries.audit_sample_by_category(spark, folder).toPandas().merge(population)
    )
    assert (
        len(sample)
        == strata.size().clip(upper=50).sum()
        == sample.transaction_id.nunique()
    )
    assert (sample.weight == sample["size"] / sample["size"].clip(upper=50)).all()
    assert (
        sample[["by_amount", "by_transaction_id"]].mean() - 0.5
    ).abs().max() <= 1.5 / math.sqrt(len(sample))


def test_audit_sample_depends_on_seed_not_partitioning(spark, awkward_snapshot):
    transactions = snapshot.transactions(spark, awkward_snapshot)
    sample = rows(sketches.sample_for_audit(transactions, seed=5))
    assert sample == rows(
        sketches.sample_for_audit(transactions.repartition(7, "amount"), seed=5)
    )
    assert sample != rows(sketches.sample_for_audit(transactions, seed=6))
