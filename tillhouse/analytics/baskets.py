"""Market basket analysis. A basket is the set of categories a customer bought from in one period."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import dates
from tillhouse.functions.text import is_non_empty
from tillhouse.operators.joins import Lookup
from tillhouse.session import shuffle_partitions
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse import dated_purchases


def _build_baskets(
    transactions: DataFrame, period: Column, min_baskets: int
) -> DataFrame:
    """Return one row per basket, with its ``items`` as a sorted array.

    Categories with fewer than ``min_baskets`` purchases (notably one-off notes) can't reach minimum support.
    Pruning them bounds basket size by the number of frequent categories, however much a customer buys.
    Baskets left empty by pruning still count toward the total.
    """
    purchases = transactions.filter(is_non_empty("category"))
    frequent_categories = (
        purchases.groupBy("category").count().filter(F.col("count") >= min_baskets)
    )
    frequent_item = F.when(F.col("count").isNotNull(), F.col("category"))
    return (
        Lookup(frequent_categories, ["category"])
        .attach(
            dated_purchases(purchases).select(
                "transaction_id", "customer_id", "date", "category"
            )
        )
        .groupBy("customer_id", period)
        .agg(F.sort_array(F.collect_set(frequent_item)).alias("items"))
        .select("items")
    )


def compute_pair_affinity(transactions: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Compute confidence and lift for category pairs that co-occur in at least ``min_baskets`` daily baskets.

    Identical baskets are pre-aggregated, as are identical basket suffixes (a category and those sorted
    after it). The suffixes are distributed across all tasks and partially aggregated into pair counts there.
    """
    baskets = materialize(
        _build_baskets(transactions, F.col("date"), min_baskets)
        .groupBy("items")
        .count()
    )
    basket_count = baskets.agg(F.zeroifnull(F.sum("count"))).first()[0]
    basket_items = baskets.select(
        "items", "count", F.posexplode("items").alias("position", "category")
    )
    category_counts = Lookup(
        basket_items.groupBy("category").agg(F.sum("count").alias("holders")),
        ["category"],
    )

    following_items = F.slice("items", F.col("position") + 2, F.size("items")).alias(
        "later"
    )
    pairs = (
        basket_items.groupBy(F.col("category").alias("category_a"), following_items)
        .agg(F.sum("count").alias("count"))
        .select("category_a", F.explode("later").alias("category_b"), "count")
        .groupBy("category_a", "category_b")
        .agg(F.sum("count").alias("baskets"))
        .filter(F.col("baskets") >= min_baskets)
    )
    for side in "ab":
        pairs = category_counts.attach(
            pairs, category=f"category_{side}", holders=f"holders_{side}"
        )
    pair_count = F.col("baskets").cast("double")
    return pairs.select(
        "category_a",
        "category_b",
        "baskets",
        (pair_count / F.col("holders_a")).alias("confidence_a_to_b"),
        (pair_count / F.col("holders_b")).alias("confidence_b_to_a"),
        (
            pair_count
            * basket_count
            / (F.col("holders_a").cast("double") * F.col("holders_b"))
        ).alias("lift"),
    )


def find_frequent_itemsets(
    transactions: DataFrame, one_in: int = 200, min_baskets: int = 20
) -> DataFrame:
    """Find category sets with support of at least 1 / ``one_in`` and at least ``min_baskets`` monthly baskets.

    Uses Spark's parallel FP-growth, so the results are exact.
    """
    baskets = materialize(
        _build_baskets(transactions, dates.month_index("date"), min_baskets)
    )
    basket_count = baskets.count()
    min_count = max(math.ceil(basket_count / one_in), min_baskets)
    # FP-growth takes support as a fraction and rounds the count up; subtracting 0.5 yields exactly min_count.
    min_support = (min_count - 0.5) / max(basket_count, min_count)
    fp_growth = FPGrowth(
        minSupport=min_support,
        numPartitions=shuffle_partitions(transactions.sparkSession),
    )
    return fp_growth.fit(baskets).freqItemsets.select(
        F.array_join(F.sort_array("items"), "|").alias("categories"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("baskets"),
        (F.col("freq") / max(basket_count, 1)).alias("support"),
    )
