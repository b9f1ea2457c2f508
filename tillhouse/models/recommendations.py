"""Item-based collaborative filtering to recommend categories that a customer hasn't purchased.

Each category has a co-purchase distribution over other categories, smoothed towards overall demand. A
customer's score for a candidate is its weighted mean co-purchase rate over the categories they buy. The model is a
sparse table over all categories, fitted in one pass, so the same history gives the same recommendations.

A candidate's highest co-purchase rate is an upper bound (``ceiling``) on its score. Candidates are scored in
descending order of that bound, stopping early for a customer once their top k exceed every remaining bound.
The result matches exhaustive scoring, but the long tail is scored only where it could reach the top k.
"""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.text import is_non_empty
from tillhouse.operators.dedup import top_per_key
from tillhouse.operators.joins import Lookup
from tillhouse.operators.running import RunningAggregate, with_running_aggregates
from tillhouse.session import shuffle_partitions
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse import dated_purchases

# Weight of the prior that smooths a category's co-purchase distribution towards overall demand.
_PRIOR_WEIGHT = 5


def _round_score(score: Column) -> Column:
    """Scale and round a score so that floating-point summation order doesn't break ties."""
    return F.rint(score * 1e10)


def _compute_preferences(history: DataFrame) -> DataFrame:
    """Compute the training weight (``mix``) and scoring weight (``say``) per customer and category.

    Both are normalized for the customer's purchase volume. The scoring weight strongly favours frequent categories.
    """
    purchase_counts = history.groupBy("customer_id", "category").agg(
        F.count("*").cast("double").alias("purchases")
    )
    purchases = F.col("purchases")
    customer_window = Window.partitionBy("customer_id")
    training_weight = F.sqrt(purchases / F.sum(purchases).over(customer_window))
    scoring_weight = purchases**2 / F.sum(purchases**2).over(customer_window)
    return materialize(
        purchase_counts.select(
            "customer_id",
            "category",
            training_weight.alias("mix"),
            scoring_weight.alias("say"),
        )
    )


def _fit_affinity_model(preferences: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit the co-purchase rate from ``category`` to candidate ``offer`` as ``affinity + openness * demand``.

    Return the pairs with their affinity, and the categories with their smoothing weight (``openness``), demand,
    score upper bound (``ceiling``) and ``rank`` by that bound.
    """
    candidates = preferences.select(
        "customer_id", F.col("category").alias("offer"), F.col("mix").alias("other_mix")
    )
    weight = F.when(
        F.col("category") != F.col("offer"), F.col("mix") * F.col("other_mix")
    ).otherwise(0.0)
    co_purchases = preferences.join(candidates, "customer_id").groupBy(
        "category", "offer"
    )
    pairs = materialize(co_purchases.agg(F.sum(weight).alias("weight")))
    total_weight = pairs.agg(
        F.zeroifnull(F.sum("weight")) + F.count_if(F.col("category") == F.col("offer"))
    ).first()[0]

    categories = pairs.groupBy("category").agg(
        (_PRIOR_WEIGHT / (F.sum("weight") + _PRIOR_WEIGHT)).alias("openness"),
        ((F.sum("weight") + 1) / total_weight).alias("demand"),
    )
    categories = Lookup(categories, ["category"])
    candidate_demand = categories.rows.select(
        F.col("category").alias("offer"), "demand"
    )
    pairs = categories.attach(pairs).drop("demand").join(candidate_demand, "offer")
    pairs = pairs.withColumn(
        "affinity", F.col("weight") * F.col("openness") / _PRIOR_WEIGHT
    )

    pair_bound = F.greatest(
        F.col("affinity") + F.col("openness") * F.col("demand"), "demand"
    )
    upper_bounds = pairs.groupBy(F.col("offer").alias("category")).agg(
        F.max(pair_bound).alias("ceiling")
    )
    category_stats = materialize(upper_bounds.join(categories.rows, "category"))
    ranked = with_running_aggregates(
        category_stats,
        [],
        [F.desc("ceiling"), "category"],
        {"rank": RunningAggregate("sum", F.lit(1))},
    )
    return pairs.select("category", "offer", "affinity"), materialize(ranked)


def _select_top_categories(
    preferences: DataFrame,
    pairs: DataFrame,
    categories: DataFrame,
    max_rank: int,
    top_k: int,
) -> DataFrame:
    """Return each customer's ``top_k`` unpurchased categories up to ``max_rank``, with ``score`` and ``place``."""
    candidates = categories.filter(F.col("rank") <= max_rank).select(
        F.col("category").alias("offer"), "rank", "demand"
    )
    affinity_terms = Lookup(pairs.join(candidates, "offer"), ["category"]).attach(
        preferences, "inner"
    )
    affinity_terms = affinity_terms.select(
        "customer_id",
        "rank",
        (F.col("say") * F.col("affinity")).alias("liking"),
        (F.col("category") == F.col("offer")).alias("owns"),
    )
    smoothing_weights = (
        Lookup(categories.select("category", "openness"), ["category"])
        .attach(preferences)
        .groupBy("customer_id")
    )
    demand_terms = smoothing_weights.agg(
        F.sum(F.col("say") * F.col("openness")).alias("openness")
    )
    demand_terms = demand_terms.withColumn(
        "rank", F.explode(F.sequence(F.lit(1), F.lit(max_rank)))
    )

    summed = affinity_terms.unionByName(demand_terms, allowMissingColumns=True).groupBy(
        "customer_id", "rank"
    )
    summed = summed.agg(
        F.sum("liking").alias("liking"),
        F.sum("openness").alias("openness"),
        F.count_if("owns").alias("owns"),
    )
    unpurchased = Lookup(candidates, ["rank"]).attach(
        summed.filter(F.col("owns") == 0), "inner", is_hot=F.lit(True)
    )
    score = _round_score(
        F.zeroifnull("liking") + F.col("openness") * F.col("demand")
    ).alias("score")
    return top_per_key(
        unpurchased.select("customer_id", "offer", score),
        ["customer_id"],
        [F.desc("score"), "offer"],
        top_k,
    )


def recommend(transactions: DataFrame, cutoff: date, top_k: int = 3) -> DataFrame:
    """Recommend the ``top_k`` unpurchased categories for each customer, based on purchases before ``cutoff``."""
    preferences = _compute_preferences(
        dated_purchases(transactions.filter(is_non_empty("category"))).filter(
            F.col("date") < F.lit(cutoff)
        )
    )
    pairs, categories = _fit_affinity_model(preferences)
    results, max_rank = [], 16 * top_k
    while True:
        repartitioned = preferences.repartition(
            shuffle_partitions(preferences.sparkSession), "customer_id"
        )
        top_categories = materialize(
            _select_top_categories(repartitioned, pairs, categories, max_rank, top_k)
        )
        next_bound = (
            categories.filter(F.col("rank") == max_rank + 1)
            .select(_round_score(F.col("ceiling")))
            .first()
        )
        if next_bound is None:
            results.append(top_categories)
            break
        completed_customers = top_categories.filter(
            (F.col("place") == top_k) & (F.col("score") > next_bound[0])
        ).select("customer_id")
        results.append(
            top_categories.join(completed_customers, "customer_id", "left_semi")
        )
        preferences = materialize(
            preferences.join(completed_customers, "customer_id", "left_anti")
        )
        max_rank = 8 * max_rank
        if preferences.isEmpty():
            break
    return reduce(DataFrame.union, results).select(
        "customer_id", "place", F.col("offer").alias("category")
    )
