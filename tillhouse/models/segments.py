"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.rankings import summarize_purchases
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize

_MEASURES = ("transactions", "total_amount", "recency_days")


def segment_customers(
    transactions: DataFrame, num_segments: int = 5, num_runs: int = 3, seed: int = 0
) -> DataFrame:
    """Assign each purchasing customer a k-means segment using standardised, log-transformed RFM features.

    K-means can converge to a poor local optimum, for example with the walk-in account in its own segment. So
    ``num_runs`` models are fitted concurrently with different seeds, and the one with the lowest cost is kept.
    """
    summaries = materialize(summarize_purchases(transactions))
    last_day = summaries.agg(F.max(F.unix_date("last_purchase"))).first()[0]
    recency = F.lit(last_day) - F.unix_date("last_purchase")
    customers = summaries.withColumn("recency_days", recency).drop("last_purchase")
    moments = customers.agg(
        *[
            F.array(F.avg(F.log1p(name)), F.stddev_pop(F.log1p(name)))
            for name in _MEASURES
        ]
    ).first()
    if not any(stddev for _, stddev in moments):
        return customers.withColumn("segment", F.lit(0))

    scaled = [
        (F.log1p(name) - mean) / (stddev or 1.0)
        for name, (mean, stddev) in zip(_MEASURES, moments)
    ]
    features = customers.withColumn("features", array_to_vector(F.array(*scaled)))

    def fit_kmeans(run_index: int) -> KMeansModel:
        return KMeans(
            k=num_segments,
            seed=seed + run_index,
            maxIter=100,
            tol=5e-3,
            predictionCol="segment",
        ).fit(features)

    models = run_concurrently(
        transactions.sparkSession,
        *[partial(fit_kmeans, run_index) for run_index in range(num_runs)]
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features)
        .drop("features")
    )
