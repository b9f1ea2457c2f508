"""Outlier detection and sigma-clipped statistics for transaction amounts by category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import money
from tillhouse.operators.clipping import sigma_clip
from tillhouse.operators.joins import Lookup
from tillhouse.operators.running import exact_quantiles


def find_outliers(transactions: DataFrame, ranges: float = 3) -> DataFrame:
    """Return transactions with an amount above Q3 + ``ranges`` * IQR, using exact quartiles per category."""
    quartiles = Lookup(
        exact_quantiles(transactions, ["category"], "amount", {"q1": 0.25, "q3": 0.75}),
        ["category"],
    )
    amount, q1, q3 = (
        money.round_cents(money.cents(name)) for name in ("amount", "q1", "q3")
    )
    enriched = quartiles.attach(
        transactions.select(
            "transaction_id", "category", "amount", "is_large_transaction"
        )
    )
    return enriched.filter(amount > q3 + ranges * (q3 - q1))


def compute_clipped_stats(transactions: DataFrame, num_stddevs: float = 3) -> DataFrame:
    """Compute amount statistics per category after sigma clipping to convergence."""
    return sigma_clip(transactions, "category", "amount", num_stddevs).select(
        "category",
        F.col("rows").alias("transactions"),
        "kept",
        F.col("mean").alias("mean_amount"),
        F.col("low").alias("min_kept"),
        F.col("high").alias("max_kept"),
    )
