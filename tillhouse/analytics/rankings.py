"""Customer rankings, computed without sorting all customers in a single task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import money
from tillhouse.functions.text import is_non_empty
from tillhouse.operators.dedup import top_per_key
from tillhouse.operators.joins import Lookup
from tillhouse.operators.running import RunningAggregate, with_running_aggregates
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse import get_current_profiles, dated_purchases, spend_by_customer


def spending_rank(profiles: DataFrame, transactions: DataFrame) -> DataFrame:
    """Rank all customers by spending, with the cumulative share of total spending at each rank.

    Ties share a rank; customers without purchases rank last. Ranks are computed once per distinct
    total, so large groups of customers with equal or no spending collapse to a single row.
    """
    customers = materialize(
        profiles.select("customer_id")
        .distinct()
        .join(spend_by_customer(transactions), "customer_id", "left")
        .select("customer_id", money.round_cents("cents").alias("cents"))
    )
    total_cents = customers.agg(F.zeroifnull(F.sum("cents"))).first()[0]
    ranks = with_running_aggregates(
        customers.groupBy("cents").count(),
        keys=[],
        order=[F.desc_nulls_last("cents")],
        measures={
            "ahead": RunningAggregate("sum", "count", "previous"),
            "carried": RunningAggregate("sum", F.expr("count * cents")),
        },
    )
    ranked = Lookup(ranks, ["cents"]).attach(customers)
    return ranked.select(
        "customer_id",
        money.cents_to_amount("cents").alias("total_spending"),
        (F.col("ahead") + 1).alias("spending_rank"),
        F.when(
            F.col("cents").isNotNull(), F.try_divide("carried", F.lit(total_cents))
        ).alias("cumulative_share"),
    )


def get_top_customers(
    profiles: DataFrame, transactions: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top ``n`` spenders per category with their current names, breaking ties by lowest customer ID."""
    spending = (
        transactions.filter(is_non_empty("customer_id") & is_non_empty("category"))
        .groupBy("category", "customer_id")
        .agg(F.count("*").alias("transactions"), money.total().alias("total_amount"))
    )
    top_customers = top_per_key(
        spending, ["category"], [F.desc("total_amount"), "customer_id"], n
    )
    return top_customers.join(
        get_current_profiles(profiles), "customer_id", "left"
    ).select(
        "category",
        "place",
        "customer_id",
        "first_name",
        "last_name",
        "transactions",
        "total_amount",
    )


def summarize_purchases(transactions: DataFrame) -> DataFrame:
    """Return each buyer's last purchase date, transaction count and total amount, using only dated transactions."""
    by_customer = dated_purchases(transactions).groupBy("customer_id")
    return by_customer.agg(
        F.max("date").alias("last_purchase"),
        F.count("*").alias("transactions"),
        money.total().alias("total_amount"),
    )


def compute_rfm_scores(transactions: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Score each buyer from 1 to ``num_buckets`` on recency, frequency and monetary value (RFM).

    A score is an exact quantile bucket based on the fraction of customers with a strictly smaller value, so ties
    get equal scores. Only each bucket's lower bound is collected to the driver, then used to assign the scores.
    """
    customers = materialize(summarize_purchases(transactions))
    measures = {
        "recency_score": F.unix_date("last_purchase").cast("double"),
        "frequency_score": F.col("transactions").cast("double"),
        "monetary_score": F.col("total_amount"),
    }
    grouped = (
        customers.withColumns(measures)
        .unpivot([], list(measures), "measure", "value")
        .groupBy("measure", "value")
    )
    ranks = with_running_aggregates(
        grouped.count(),
        ["measure"],
        ["value"],
        {"below": RunningAggregate("sum", "count", "previous")},
    )
    score = 1 + F.floor(num_buckets * F.col("below") / max(customers.count(), 1))
    thresholds = (
        ranks.groupBy("measure", score.alias("score"))
        .agg(F.min("value").alias("value"))
        .collect()
    )

    scores = {name: F.lit(1) for name in measures}
    for threshold in sorted(thresholds):
        meets_threshold = measures[threshold.measure] >= threshold.value
        scores[threshold.measure] = F.when(meets_threshold, threshold.score).otherwise(
            scores[threshold.measure]
        )
    return customers.withColumns(scores)
