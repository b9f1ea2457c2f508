"""Customer churn and spend predictions for the period after a cutoff date.

Both models are trained on the period before the cutoff, with features as of its start and labels from
the period itself. They are then applied to the features as of the cutoff. Transactions on or after
the cutoff are used only for evaluation.
"""

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import money
from tillhouse.models.evaluation import (
    EvaluationResult,
    area_under_roc,
    rank_correlation,
)
from tillhouse.sources.scratch import cached, materialize
from tillhouse.warehouse import dated_purchases

QUARTER_DAYS = 92

_LOOKBACK_DAYS = (30, 90, 180, 365)

# Cap on the amounts in a customer's average, since larger outliers are poor predictors of the next purchase.
_AMOUNT_CAP = 10 * money.LARGE_AMOUNT_THRESHOLD

# Pseudo-count that shrinks a customer's average amount towards the global average.
_PRIOR_PURCHASES = 10


def _customer_snapshot_at(cutoff: date, horizon_days: int) -> Column:
    """Aggregate a customer's daily purchases into history before ``cutoff`` and outcomes over the horizon."""
    age_days = F.datediff(F.lit(cutoff), "date")
    is_past = age_days > 0
    is_outcome = age_days.between(1 - horizon_days, 0)

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    return F.struct(
        F.min(F.when(is_past, age_days)).alias("recency"),
        F.max(F.when(is_past, age_days)).alias("tenure"),
        F.count_if(is_past).alias("days"),
        sum_if("purchases", is_past).alias("purchases"),
        *[
            sum_if("purchases", age_days.between(1, days)).alias(f"purchases_{days}")
            for days in _LOOKBACK_DAYS
        ],
        sum_if("ordinary_cents", is_past).alias("ordinary_cents"),
        sum_if("purchases", is_outcome).alias("next_purchases"),
        sum_if("cents", is_outcome).alias("next_cents"),
    )


def _build_feature_vector() -> Column:
    recency = F.col("recency")
    tenure = F.col("tenure")
    active_days = F.col("days")
    # Expected number of active days since the last purchase, at the customer's historical rate.
    missed_days = recency * active_days / (tenure - recency + 60)
    features = [
        recency,
        tenure,
        active_days,
        missed_days,
        "purchases",
        *[f"purchases_{days}" for days in _LOOKBACK_DAYS],
    ]
    return array_to_vector(
        F.array(*map(F.log1p, features), F.sqrt(F.least(missed_days, F.lit(25))))
    )


def _build_customer_snapshots(
    transactions: DataFrame, cutoff: date, horizon_days: int
) -> tuple[DataFrame, DataFrame]:
    """Build customer snapshots for training (one horizon before the cutoff) and scoring (at the cutoff)."""
    daily_purchases = (
        dated_purchases(transactions)
        .groupBy("customer_id", "date")
        .agg(
            F.count("*").alias("purchases"),
            F.sum(money.cents()).alias("cents"),
            F.sum(money.cents(F.least("amount", F.lit(_AMOUNT_CAP)))).alias(
                "ordinary_cents"
            ),
        )
    )
    cutoffs = {"earlier": cutoff - timedelta(days=horizon_days), "current": cutoff}
    snapshot_cols = [
        _customer_snapshot_at(day, horizon_days).alias(name)
        for name, day in cutoffs.items()
    ]
    snapshots = materialize(daily_purchases.groupBy("customer_id").agg(*snapshot_cols))
    training_snapshot, scoring_snapshot = (
        snapshots.select("customer_id", f"{name}.*")
        .filter(F.col("days") > 0)
        .withColumn("features", _build_feature_vector())
        for name in cutoffs
    )
    return training_snapshot, scoring_snapshot


def _fit_and_predict(
    training_snapshot: DataFrame,
    scoring_snapshot: DataFrame,
    family: str,
    label: Column,
    weight: Column,
) -> DataFrame:
    """Fit a GLM and add its ``prediction`` to ``scoring_snapshot``, or a constant if the training labels don't vary."""
    with cached(
        training_snapshot.select(
            "features", label.cast("double").alias("label"), weight.alias("weight")
        )
    ) as training:
        min_label, max_label = training.agg(F.min("label"), F.max("label")).first()
        if min_label == max_label:
            return scoring_snapshot.withColumn(
                "prediction", F.lit(0.5 if min_label is None else min_label)
            )
        estimator = GeneralizedLinearRegression(
            family=family, weightCol="weight", regParam=1e-3, tol=1e-3
        )
        return estimator.fit(training).transform(scoring_snapshot)


def predict_churn_risk(
    transactions: DataFrame, cutoff: date, horizon_days: int = QUARTER_DAYS
) -> EvaluationResult:
    """Predict each customer's probability of no purchases in the period from ``cutoff``, using logistic regression."""
    training_snapshot, scoring_snapshot = _build_customer_snapshots(
        transactions, cutoff, horizon_days
    )
    churned = F.col("next_purchases") == 0
    scored = _fit_and_predict(
        training_snapshot, scoring_snapshot, "binomial", churned, F.lit(1.0)
    )
    probability = F.round("prediction", 6).alias("churn_probability")
    predictions = materialize(
        scored.select("customer_id", probability, churned.alias("churned"))
    )
    label = F.col("churned").cast("double")
    errors = predictions.agg(
        F.avg((F.col("churn_probability") - label) ** 2).alias("mean_squared_error"),
        F.var_pop(label).alias("outcome_variance"),
    )
    metrics = {
        "area_under_roc": area_under_roc(predictions, "churn_probability", "churned"),
        **errors.first().asDict(),
    }
    return EvaluationResult(predictions, "churn_probability", metrics)


def predict_future_spend(
    transactions: DataFrame, cutoff: date, horizon_days: int = QUARTER_DAYS
) -> EvaluationResult:
    """Predict each customer's expected spend in the period from ``cutoff``.

    Spend is the purchase count from a Poisson regression times the customer's smoothed average amount. High-volume
    accounts are downweighted in the regression; otherwise the walk-in account would dominate the fit.
    """
    training_snapshot, scoring_snapshot = _build_customer_snapshots(
        transactions, cutoff, horizon_days
    )
    scored = _fit_and_predict(
        training_snapshot,
        scoring_snapshot,
        "poisson",
        F.col("next_purchases"),
        1 / (1 + F.col("purchases_90")),
    )
    global_mean_cents = scoring_snapshot.agg(
        F.zeroifnull(F.sum("ordinary_cents") / F.sum("purchases"))
    ).first()[0]
    smoothed_mean_cents = (
        F.col("ordinary_cents") + _PRIOR_PURCHASES * global_mean_cents
    ) / (F.col("purchases") + _PRIOR_PURCHASES)
    predictions = materialize(
        scored.select(
            "customer_id",
            money.cents_to_amount(F.col("prediction") * smoothed_mean_cents).alias(
                "predicted_spend"
            ),
            money.cents_to_amount("next_cents").alias("actual_spend"),
        )
    )
    totals = predictions.agg(
        *[
            money.total(f"{prefix}_spend").alias(f"{prefix}_total")
            for prefix in ("predicted", "actual")
        ]
    )
    metrics = {
        "rank_correlation": rank_correlation(
            predictions, "predicted_spend", "actual_spend"
        ),
        **totals.first().asDict(),
    }
    return EvaluationResult(predictions, "predicted_spend", metrics)
