"""Model entry points that train on a snapshot directory. By default the last quarter of 2024 is held out."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.models import (
    anomalies,
    categories,
    demand,
    outlook,
    recommendations,
    segments,
)
from tillhouse.sources.snapshot import transactions

HOLDOUT_START_DATE = date(2024, 10, 1)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_customers(transactions(spark, data_dir))


def churn_risk_scores(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Return each customer's probability of no purchases in the next quarter, with the actual outcome."""
    return outlook.predict_churn_risk(transactions(spark, data_dir), cutoff).reported()


def customer_future_spend(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Return each customer's predicted and actual spend for the next quarter."""
    return outlook.predict_future_spend(
        transactions(spark, data_dir), cutoff
    ).reported()


def category_daily_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Return each category's forecast and actual daily transaction counts for four weeks."""
    return demand.forecast_daily_demand(
        transactions(spark, data_dir), cutoff
    ).reported()


def category_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Recommend three unpurchased categories per customer using collaborative filtering."""
    return recommendations.recommend(transactions(spark, data_dir), cutoff)


def missing_category_prediction(
    spark: SparkSession, data_dir: str, test_month: str = "2024-12"
) -> DataFrame:
    """Predict categories for transactions that lack one, and for a held-out month."""
    held_out = F.col("transaction_date").startswith(test_month)
    return categories.predict_categories(
        transactions(spark, data_dir), held_out
    ).reported()


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each transaction's amount, category and time depart from its customer's habits."""
    return anomalies.score_anomalies(transactions(spark, data_dir))
