"""Model predictions and their evaluation metrics on held-out data."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import log_bucket

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EvaluationResult:
    """A model's output ``rows``, its ``prediction`` column name, and its held-out ``quality`` metrics by name."""

    rows: DataFrame
    prediction: str
    quality: Mapping[str, float | None]

    def reported(self) -> DataFrame:
        """Log the metrics and return the rows with the metrics stored in the prediction column's metadata."""
        log.info("held-out quality of %s: %s", self.prediction, dict(self.quality))
        return self.rows.withMetadata(self.prediction, {"held_out": dict(self.quality)})


def _mean_ranks(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    _, inverse = np.unique(values, return_inverse=True)
    tie_counts = np.bincount(inverse, weights=counts)
    return (np.cumsum(tie_counts) - (tie_counts - 1) / 2)[inverse]


def rank_correlation(df: DataFrame, x_col: str, y_col: str) -> float | None:
    """Compute Spearman's correlation of two amount columns from a bounded histogram in which values within 6% tie."""
    histogram = np.array(
        df.groupBy(log_bucket(x_col, 16), log_bucket(y_col, 16)).count().collect(),
        dtype=float,
    )
    if (
        len(histogram) < 2
        or np.ptp(histogram[:, 0]) == 0
        or np.ptp(histogram[:, 1]) == 0
    ):
        return None
    counts = histogram[:, 2]
    covariance = np.cov(
        _mean_ranks(histogram[:, 0], counts),
        _mean_ranks(histogram[:, 1], counts),
        aweights=counts,
    )
    return float(covariance[0, 1] / np.sqrt(covariance[0, 0] * covariance[1, 1]))


def area_under_roc(df: DataFrame, probability_col: str, label_col: str) -> float | None:
    """Compute ROC AUC with probabilities rounded to four decimal places, or ``None`` if either class is absent."""
    histogram = np.array(
        df.groupBy(F.round(probability_col, 4), label_col).count().collect(),
        dtype=float,
    ).reshape(-1, 3)
    is_positive = histogram[:, 1] == 1
    counts = histogram[:, 2]
    positives = counts[is_positive].sum()
    negatives = counts[~is_positive].sum()
    if not positives or not negatives:
        return None
    rank_sum = (_mean_ranks(histogram[:, 0], counts) * counts)[is_positive].sum()
    return float((rank_sum - positives * (positives + 1) / 2) / (positives * negatives))
