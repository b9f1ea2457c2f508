"""Naive Bayes imputation of missing categories from the amount and the customer's other purchases.

A category's score is the customer's purchase count for it, smoothed with its global frequency, times the
share of its transactions that fall into the amount's band.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import log_bucket
from tillhouse.functions.text import is_non_empty
from tillhouse.models.evaluation import EvaluationResult
from tillhouse.operators.joins import Lookup
from tillhouse.sources.scratch import materialize

# Pseudo-count that smooths a customer's category distribution towards the global one.
_PRIOR_PURCHASES = 12

# Pseudo-count added to a category's total, but not to any band, to damp its band likelihoods.
_PRIOR_AMOUNTS = 20


def _score_category(purchase_count: Column, num_examples: int) -> Column:
    """Return a (score, category) struct, given the customer's ``purchase_count`` in that category."""
    prior = purchase_count + _PRIOR_PURCHASES * F.col("overall") / num_examples
    likelihood = F.col("in_band") / (F.col("overall") + _PRIOR_AMOUNTS)
    return F.struct((prior * likelihood).alias("score"), "category")


def _count_by_amount_band(training: DataFrame) -> Lookup:
    """Count each category's transactions per band and overall. A category has a few dozen bands at most."""
    band_counts = training.groupBy("category", "band").agg(
        F.count("*").alias("in_band")
    )
    category_total = F.sum("in_band").over(Window.partitionBy("category"))
    return Lookup(
        band_counts.withColumn("overall", category_total), ["category", "band"]
    )


def _find_best_purchased_categories(
    training: DataFrame, to_predict: DataFrame, band_counts: Lookup, num_examples: int
) -> Lookup:
    """Find the highest-scoring purchased category for each customer and band in ``to_predict``."""
    purchase_counts = (
        training.filter(is_non_empty("customer_id"))
        .groupBy("customer_id", "category")
        .count()
    )
    customer_bands = Lookup(
        to_predict.filter(is_non_empty("customer_id"))
        .select("customer_id", "band")
        .distinct(),
        ["customer_id"],
    )
    candidates = band_counts.attach(
        customer_bands.attach(materialize(purchase_counts), "inner"), "inner"
    )
    best = candidates.groupBy("customer_id", "band").agg(
        F.max(_score_category(F.col("count"), num_examples)).alias("by_habit")
    )
    return Lookup(best, ["customer_id", "band"])


def predict_categories(transactions: DataFrame, held_out: Column) -> EvaluationResult:
    """Predict categories for rows that lack one (role ``missing``) and for ``held_out`` rows (role ``test``).

    The model is trained on all other rows; test labels are used only to measure accuracy.
    """
    role = F.when(~is_non_empty("category"), "missing").when(held_out, "test")
    features = transactions.select(
        "transaction_id",
        "customer_id",
        "category",
        role.alias("role"),
        log_bucket("amount", 3).alias("band"),
    )
    training = features.filter(F.col("role").isNull())
    to_predict = features.filter(F.col("role").isNotNull())

    band_counts = _count_by_amount_band(training)
    num_examples, majority_category = band_counts.rows.agg(
        F.sum("in_band"), F.max(F.struct("overall", "category"))["category"]
    ).first()
    num_examples = num_examples or 1
    # The best category a customer has never purchased depends only on the band, so comparing it
    # with the customer's purchased categories is enough to find the overall best.
    best_by_band = Lookup(
        band_counts.rows.groupBy("band").agg(
            F.max(_score_category(F.lit(0), num_examples)).alias("by_band")
        ),
        ["band"],
    )
    best_purchased = _find_best_purchased_categories(
        training, to_predict, band_counts, num_examples
    )

    predicted = F.coalesce(
        F.greatest("by_band", "by_habit")["category"], F.lit(majority_category)
    )
    predictions = materialize(
        best_purchased.attach(best_by_band.attach(to_predict)).select(
            "transaction_id",
            "role",
            predicted.alias("predicted_category"),
            F.when(F.col("role") == "test", F.col("category")).alias("actual_category"),
        )
    )
    actual = F.col("actual_category")
    metrics = predictions.agg(
        F.avg((actual == F.col("predicted_category")).cast("int")).alias("accuracy"),
        F.avg((actual == F.lit(majority_category)).cast("int")).alias(
            "commonest_category_accuracy"
        ),
    )
    return EvaluationResult(predictions, "predicted_category", metrics.first().asDict())
