"""Approximate aggregations using bounded-size sketches, and reproducible sampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.dedup import top_per_key
from tillhouse.operators.groups import add_placeholder_rows
from tillhouse.operators.joins import join_null_safe
from tillhouse.sources.tables import Table
from tillhouse.warehouse import dated_purchases

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95, "p99": 0.99}

# Per-partition sketches are first merged into this many buckets to bound the input to the final merge.
_MERGE_BUCKETS = 256


def store_customer_sketches(
    transactions: DataFrame, target: str, log2_registers: int = 13
) -> DataFrame:
    """Overwrite ``target`` with one HyperLogLog sketch of buyers per month and category.

    At the default precision, a sketch takes at most about 8 KB and has a standard error near 1.2%.
    """
    sketches = (
        dated_purchases(transactions)
        .groupBy(F.trunc("date", "month").alias("month_start"), "category")
        .agg(
            F.count("*").alias("transactions"),
            F.hll_sketch_agg("customer_id", log2_registers).alias("buyers"),
        )
    )
    return Table(transactions.sparkSession, target).replace(sketches).read()


def active_customers(sketches: DataFrame) -> DataFrame:
    """Merge stored sketches to estimate distinct buyers per month and category, per month, per category and overall."""
    levels = ["month_category", "month", "category", "all"]
    level = F.col("level")
    return (
        add_placeholder_rows(
            sketches.withColumn("level", F.explode(F.lit(levels))), "level", ["all"]
        )
        .groupBy(
            level,
            F.when(level.startswith("month"), F.col("month_start")).alias(
                "month_start"
            ),
            F.when(level.endswith("category"), F.col("category")).alias("category"),
        )
        .agg(
            F.zeroifnull(F.sum("transactions")).alias("transactions"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias(
                "customers_estimate"
            ),
        )
    )


def estimate_amount_quantiles(
    transactions: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Compute exact min and max amounts and approximate quantiles per category (rank error <= 1 / ``accuracy``)."""
    estimates = F.percentile_approx("amount", list(QUANTILES.values()), accuracy)
    return transactions.groupBy("category").agg(
        F.count("*").alias("transactions"),
        F.min("amount").alias("min_amount"),
        *[estimates[i].alias(name) for i, name in enumerate(QUANTILES)],
        F.max("amount").alias("max_amount"),
    )


def find_heavy_hitters(transactions: DataFrame, k: int = 2000) -> DataFrame:
    """Find customer IDs that account for more than 1 / ``k`` of transactions, using a frequent-items sketch.

    The sketch never underestimates, so there are no false negatives. With ten counters for each ID
    that could qualify, it overestimates by less than half the threshold.
    """
    max_items_tracked = F.lit(10 * k)
    partial_sketches = transactions.groupBy(
        F.spark_partition_id() % _MERGE_BUCKETS
    ).agg(
        F.call_function(
            "approx_top_k_accumulate", F.col("customer_id"), max_items_tracked
        ).alias("sketch"),
        F.count("customer_id").alias("rows"),
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    summary = partial_sketches.groupBy(F.lit("all").alias("scope")).agg(
        F.call_function("approx_top_k_estimate", merged_sketch, F.lit(2 * k)).alias(
            "leaders"
        ),
        F.sum("rows").alias("total_transactions"),
    )
    candidates = summary.select(
        F.inline("leaders").alias("customer_id", "transactions_estimate"),
        "total_transactions",
    )
    is_heavy_hitter = F.col("transactions_estimate") * k > F.col("total_transactions")
    return candidates.filter(F.col("customer_id").isNotNull() & is_heavy_hitter)


def sample_for_audit(
    transactions: DataFrame, seed: int = 0, sample_size: int = 50
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` rows per category, with inverse-probability weights.

    Rows are ordered by a seeded hash of their ID, so the sample is independent of input order and partitioning.
    """
    hashed = transactions.withColumn("lot", F.xxhash64(F.lit(seed), "transaction_id"))
    sampled = top_per_key(hashed, ["category"], ["lot", "transaction_id"], sample_size)
    weights = transactions.groupBy("category").agg(
        F.greatest(F.count("*") / sample_size, F.lit(1.0)).alias("weight")
    )
    return join_null_safe(sampled, weights, ["category"]).select(
        "transaction_id", "category", "amount", "weight"
    )
