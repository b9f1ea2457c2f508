"""Evaluate the models on holdout data and check for data leakage."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    LARGE_DATA_CONF,
    get_data_dir,
    rows,
    select,
    stored_transactions,
)
from tillhouse import catalog, specs
from tillhouse.models import (
    anomalies,
    categories,
    demand,
    outlook,
    queries,
    recommendations,
    segments,
)
from tillhouse.session import settings
from tillhouse.sources import snapshot

CUTOFF = queries.HOLDOUT_START_DATE

NEXT_QUARTER_SQL = """
SELECT customer_id, count(*) FILTER (date BETWEEN '2024-10-01' AND '2024-12-31') = 0 AS churned,
       coalesce(round(sum(exact_amount) FILTER (date BETWEEN '2024-10-01' AND '2024-12-31'), 2), 0)::DOUBLE
           AS actual_spend
FROM stored_transaction WHERE customer_id <> ''
GROUP BY 1 HAVING min(date) < '2024-10-01'
"""


@pytest.fixture(params=["sf0.01", "sf0.1"])
def folder(request):
    return get_data_dir(request.param)


def matched(result, expected):
    """Assert that `result` matches `expected` on their shared columns and return it as a pandas DataFrame."""
    result_pdf = result.toPandas()
    assert len(result_pdf.merge(expected)) == len(result_pdf) == len(expected)
    return result_pdf


def held_out(result, prediction_col):
    return result.schema[prediction_col].metadata["held_out"]


def test_segments_have_low_inertia_and_match_nearest_centroid(spark, folder):
    expected = select(
        folder,
        """
        SELECT customer_id, count(*) AS transactions, round(sum(exact_amount), 2)::DOUBLE AS total_amount,
               max(max(date)) OVER () - max(date) AS recency_days
        FROM stored_transaction WHERE customer_id <> '' AND date IS NOT NULL GROUP BY 1
        """,
    )
    result_pdf = matched(queries.customer_segments(spark, folder), expected)
    features = np.log1p(
        result_pdf[["transactions", "total_amount", "recency_days"]].to_numpy()
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(result_pdf.segment) == set(range(5))
    centroids = np.array(
        [features[result_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        squared_distances[result_pdf.index, result_pdf.segment].sum()
        <= 0.35 * (features**2).sum()
    )
    assert (squared_distances.argmin(axis=1) == result_pdf.segment).mean() >= 0.95


def test_identical_customers_form_one_segment(spark):
    transactions = stored_transactions(
        spark, [(customer, "2024-01-01", 0.1, "Books") for customer in "abcdefg"]
    )
    assert rows(segments.segment_customers(transactions), "segment") == [(0,)] * 7


def test_churn_risk(spark, folder):
    result = queries.churn_risk_scores(spark, folder)
    result_pdf = matched(result, select(folder, NEXT_QUARTER_SQL))
    risk = result_pdf.churn_probability
    churned = result_pdf.churned
    auc = (risk.rank()[churned].mean() - (churned.sum() + 1) / 2) / (~churned).sum()
    assert risk.between(0, 1).all()
    assert auc >= 0.8
    assert ((risk - churned) ** 2).mean() <= 0.8 * churned.var(ddof=0)
    assert held_out(result, "churn_probability")["area_under_roc"] == pytest.approx(
        auc, abs=1e-3
    )


def test_future_spend(spark, folder):
    result = queries.customer_future_spend(spark, folder)
    result_pdf = matched(result, select(folder, NEXT_QUARTER_SQL))
    correlation = result_pdf.predicted_spend.rank().corr(result_pdf.actual_spend.rank())
    assert (result_pdf.predicted_spend >= 0).all() and np.isfinite(
        result_pdf.predicted_spend
    ).all()
    assert correlation >= 0.5
    assert (
        0.5
        <= result_pdf.predicted_spend.clip(upper=10_000).sum()
        / result_pdf.actual_spend.clip(upper=10_000).sum()
        <= 2
    )
    assert held_out(result, "predicted_spend")["rank_correlation"] == pytest.approx(
        correlation, abs=0.01
    )


def test_forecast_error_against_trailing_average_baseline(spark, folder):
    expected = select(
        folder,
        """
        SELECT category, ahead, count(*) FILTER (date = DATE '2024-10-01' + ahead::INTEGER) AS actual_transactions,
               count(*) FILTER (date BETWEEN '2024-09-03' AND '2024-09-30') / 28 AS baseline
        FROM (SELECT category, date, unnest(range(28)) AS ahead FROM stored_transaction WHERE category <> '')
        GROUP BY 1, 2 HAVING min(date) < '2024-10-01'
        """,
    )
    result = queries.category_daily_forecast(spark, folder)
    result_pdf = matched(
        result.withColumn("ahead", F.datediff("forecast_date", F.lit(CUTOFF))), expected
    )
    forecast_error, baseline_error = (
        result_pdf[["forecast", "baseline"]]
        .sub(result_pdf.actual_transactions, axis=0)
        .pow(2)
        .sum()
    )
    assert (result_pdf.forecast >= 0).all()
    assert (
        forecast_error
        <= (0.8 if result_pdf.actual_transactions.sum() >= 10_000 else 1.1)
        * baseline_error
    )
    assert held_out(result, "forecast") == pytest.approx(
        {
            "forecast_squared_error": forecast_error,
            "baseline_squared_error": baseline_error,
        }
    )


def test_recommendations_outperform_popularity_baseline(spark, folder):
    purchases = select(
        folder,
        """
        SELECT DISTINCT customer_id, category, date < '2024-10-01' AS is_history
        FROM stored_transaction WHERE customer_id <> '' AND category <> '' AND date IS NOT NULL
        """,
    )
    history = purchases[purchases.is_history].groupby("customer_id").category.agg(set)
    holdout = purchases[~purchases.is_history].groupby("customer_id").category.agg(set)
    buyer_counts = purchases[purchases.is_history].category.value_counts()
    popular = sorted(
        buyer_counts.index, key=lambda category: (-buyer_counts[category], category)
    )

    by_customer = (
        queries.category_recommendations(spark, folder)
        .toPandas()
        .sort_values("place")
        .groupby("customer_id")
    )
    recommended = by_customer.category.agg(set)
    assert by_customer.place.agg(tuple).to_dict() == dict.fromkeys(
        history.index, (1, 2, 3)
    )
    assert ((recommended - history).map(len) == 3).all()

    def count_hits(predictions):
        return sum(
            bool(predicted & holdout.get(customer, set()))
            for customer, predicted in predictions.items()
        )

    assert count_hits(recommended) >= 1.05 * count_hits(
        history.map(lambda basket: set([c for c in popular if c not in basket][:3]))
    )


def test_recommendations_skip_already_purchased_top_categories(spark):
    baskets = {
        "all": "ABCDEF",
        "most": "ABCDE",
        "half": "ABCD",
        "leading": "ABC",
        "both": "AB",
        "one": "A",
    }
    purchases = [
        (customer, "2024-01-01", 1.0, category)
        for customer, basket in baskets.items()
        for category in basket
    ]
    actual = rows(
        recommendations.recommend(stored_transactions(spark, purchases), CUTOFF)
    )
    expected = {
        "most": "F",
        "half": "EF",
        "leading": "DEF",
        "both": "CDE",
        "one": "BCD",
    }
    assert actual == sorted(
        (customer, *ranked_item)
        for customer, items in expected.items()
        for ranked_item in enumerate(items, start=1)
    )


def test_recommendations_capture_long_tail_affinity(spark):
    baskets = [
        [f"common {(i + offset) % 100}" for offset in range(2)] for i in range(3000)
    ]
    baskets += [["rare", "rarer", "rarest"]] * 5 + [["rare"]]
    purchases = [
        (f"c{i}", "2024-01-01", 1.0, category)
        for i, basket in enumerate(baskets)
        for category in basket
    ]
    actual = recommendations.recommend(stored_transactions(spark, purchases), CUTOFF)
    assert rows(actual.where("customer_id = 'c3005'"), "place", "category")[:2] == [
        (1, "rarer"),
        (2, "rarest"),
    ]


def test_category_prediction(spark, folder):
    expected = select(
        folder,
        """
        SELECT transaction_id, nullif(category, '') AS actual_category,
               CASE WHEN actual_category IS NULL THEN 'missing'
                    WHEN transaction_date LIKE '2024-12%' THEN 'test' END AS role
        FROM stored_transactions
        """,
    )
    result = queries.missing_category_prediction(spark, folder)
    result_pdf = matched(result, expected.dropna(subset="role"))
    train_labels = expected[expected.role.isna()].actual_category
    test_pdf = result_pdf[result_pdf.role == "test"]
    accuracy = (test_pdf.predicted_category == test_pdf.actual_category).mean()
    assert result_pdf.predicted_category.isin(set(train_labels)).all()
    assert accuracy >= 1.8 * (test_pdf.actual_category == train_labels.mode()[0]).mean()
    assert held_out(result, "predicted_category")["accuracy"] == pytest.approx(accuracy)


PREDICTIONS = {
    "churn": lambda df: outlook.predict_churn_risk(df, CUTOFF).rows.drop("churned"),
    "spend": lambda df: outlook.predict_future_spend(df, CUTOFF).rows.drop(
        "actual_spend"
    ),
    "demand": lambda df: demand.forecast_daily_demand(df, CUTOFF).rows.drop(
        "actual_transactions"
    ),
    "recommendations": lambda df: recommendations.recommend(df, CUTOFF),
}


@pytest.mark.parametrize("name", PREDICTIONS)
def test_post_cutoff_data_does_not_leak_into_predictions(spark, name):
    transactions = snapshot.transactions(spark, get_data_dir("sf0.001"))
    history_df = transactions.where(F.col("transaction_date") < CUTOFF.isoformat())
    assert rows(PREDICTIONS[name](transactions)) == rows(PREDICTIONS[name](history_df))


def test_holdout_labels_do_not_leak_into_predictions(spark, awkward_snapshot):
    transactions = snapshot.transactions(spark, awkward_snapshot)
    is_holdout = F.col("transaction_date").startswith("2024-12")
    masked_df = transactions.withColumn(
        "category", F.when(is_holdout, "Secret").otherwise(F.col("category"))
    )
    expected = categories.predict_categories(transactions, is_holdout).rows
    with settings(spark, LARGE_DATA_CONF):
        actual = categories.predict_categories(masked_df, is_holdout).rows
    assert rows(actual, "transaction_id", "predicted_category") == rows(
        expected, "transaction_id", "predicted_category"
    )


@pytest.mark.parametrize("route", [{}, LARGE_DATA_CONF], ids=["small", "huge"])
def test_per_customer_outliers_have_highest_anomaly_scores(spark, route):
    outlier_rows = [
        ("early", "2024-02-01 08:00:00", 5000.0, "Bakery"),
        ("early", "2024-02-01 08:00:00", 60.0, "Taxi"),
        ("early", "2024-02-01 23:00:00", 5.0, "Bakery"),
    ]
    purchase_patterns = [
        ("early", "08:00:00", 5.0, "Bakery"),
        ("late", "23:00:00", 60.0, "Taxi"),
    ]
    normal_rows = [
        (
            customer,
            f"{date(2024, 1, 1 + i % 31)} {time}",
            amount * (1 + i % 5 / 20),
            category,
        )
        for customer, time, amount, category in purchase_patterns
        for i in range(100)
    ]
    with settings(spark, route):
        scores = anomalies.score_anomalies(
            stored_transactions(spark, outlier_rows + normal_rows)
        )
        top_anomalies = rows(
            scores.orderBy(F.desc("anomaly_score")).limit(3),
            "transaction_id",
            "main_reason",
        )
    assert top_anomalies == [("t0", "amount"), ("t1", "category"), ("t2", "time")]


@pytest.mark.parametrize(
    "name", sorted(catalog.queries().keys() - specs.load_statements().keys())
)
def test_approximate_queries_handle_edge_cases_and_empty_tables(
    spark, name, awkward_snapshot, empty_snapshot
):
    query = catalog.queries()[name]
    edge_case_result = query(spark, awkward_snapshot)
    empty_result = query(spark, empty_snapshot)
    result_pdf = edge_case_result.toPandas()
    assert len(result_pdf) > 0 and np.isfinite(result_pdf.select_dtypes("number")).all(
        axis=None
    )
    assert empty_result.dtypes == edge_case_result.dtypes
    assert empty_result.count() == (1 if name == "approx_active_customers" else 0)
