"""Anomaly scoring of transactions against each customer's baseline behaviour.

Amount, category and time of day are each scored by surprisal, the negative log-likelihood of the value.
The customer's baseline is leave-one-out, so an outlier can't mask itself. It is smoothed towards the
global baseline, which is also the fallback for new and anonymous customers.

All baselines derive from one aggregate by customer and category, which is joined back to the transactions once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import dates
from tillhouse.functions.text import is_non_empty
from tillhouse.operators.joins import Lookup
from tillhouse.operators.skew import build_hot_key_predicate
from tillhouse.sources.scratch import materialize

# Weight of the global prior, as an equivalent number of the customer's own purchases.
_PRIOR_PURCHASES = 10

# Eight three-hour buckets per day; a ninth holds transactions without a parseable time.
_DAY_PARTS = 8

# Amounts are modelled with a Student's t distribution, whose heavy tails damp the score of an extreme amount.
_TAIL_DEGREES_OF_FREEDOM = 10


def _day_part() -> Column:
    second_of_day = F.pmod(
        F.unix_seconds(dates.exact_timestamp("transaction_date")),
        F.lit(dates.SECONDS_PER_DAY),
    )
    return F.coalesce(
        F.floor(second_of_day * _DAY_PARTS / dates.SECONDS_PER_DAY).cast("int"),
        F.lit(_DAY_PARTS),
    )


def _aggregate_by_customer_category(features: DataFrame) -> DataFrame:
    """Aggregate purchase counts, log-amount sums and sums of squares, and day-part counts per customer and category."""
    aggregates = features.groupBy("customer_id", "category").agg(
        F.count("*").alias("purchases"),
        F.sum("size").alias("sizes"),
        F.sum(F.col("size") ** 2).alias("squares"),
        F.array(
            *[F.count_if(F.col("part") == part) for part in range(_DAY_PARTS + 1)]
        ).alias("parts"),
    )
    return materialize(aggregates)


def _sum_day_part_counts() -> list[Column]:
    return [F.sum(F.col("parts")[part]) for part in range(_DAY_PARTS + 1)]


def _build_category_stats(aggregates: DataFrame, global_log_mean: float) -> Lookup:
    """Build per-category coefficients such that ``slope * size - level`` is a log amount's z-score.

    The mean is leave-one-out. A rare category's standard deviation is shrunk towards 1, which also keeps it above 0.
    """
    count = F.sum("purchases")
    log_sum = F.sum("sizes")
    stddev = F.sqrt(
        (F.sum("squares") - log_sum**2 / count + _PRIOR_PURCHASES)
        / (count + _PRIOR_PURCHASES)
    )
    slope = (1 + 1 / count) / stddev
    level = (log_sum + global_log_mean) / count / stddev
    stats = aggregates.groupBy("category").agg(
        count.alias("sold"), slope.alias("slope"), level.alias("level")
    )
    return Lookup(stats, ["category"])


def _build_customer_category_stats(
    aggregates: DataFrame, global_log_mean: float
) -> Lookup:
    """Build a lookup of category and customer statistics. Customer statistics are null for anonymous customers."""
    enriched = _build_category_stats(aggregates, global_log_mean).attach(aggregates)
    slope = F.col("slope")
    level = F.col("level")
    squared_z_sum = (
        slope**2 * F.col("squares")
        - 2 * slope * level * F.col("sizes")
        + level**2 * F.col("purchases")
    )
    customer_stats = enriched.filter(is_non_empty("customer_id")).groupBy("customer_id")
    customer_stats = customer_stats.agg(
        F.sum("purchases").alias("own"),
        F.sum(slope * F.col("sizes") - level * F.col("purchases")).alias("own_excess"),
        F.sum(squared_z_sum).alias("own_squares"),
        F.array(*_sum_day_part_counts()).alias("own_parts"),
    )
    customer_category_count = F.when(
        is_non_empty("customer_id"), F.col("purchases")
    ).alias("own_in_category")
    category_stats = enriched.select(
        "customer_id", "category", "sold", "slope", "level", customer_category_count
    )
    return Lookup(
        category_stats.join(customer_stats, "customer_id", "left"),
        ["customer_id", "category"],
    )


def _smoothed_mean(leave_one_out_sum: Column, prior_mean: Column | float) -> Column:
    """Return the mean over the customer's other transactions, smoothed towards ``prior_mean``."""
    return (F.zeroifnull(leave_one_out_sum) + _PRIOR_PURCHASES * prior_mean) / (
        F.zeroifnull(F.col("own") - 1) + _PRIOR_PURCHASES
    )


def _round_score(score: Column) -> Column:
    return F.rint(score * 1e4) / 1e4


def score_anomalies(transactions: DataFrame) -> DataFrame:
    """Return each transaction's three surprisals, their sum (``anomaly_score``) and top factor (``main_reason``)."""
    features = transactions.select(
        "transaction_id",
        "customer_id",
        "category",
        F.log1p("amount").alias("size"),
        _day_part().alias("part"),
    )
    aggregates = _aggregate_by_customer_category(features)
    global_log_sum, *global_part_counts = aggregates.agg(
        *map(F.zeroifnull, [F.sum("sizes"), *_sum_day_part_counts()])
    ).first()
    global_count = max(sum(global_part_counts), 1)
    is_hot = build_hot_key_predicate(aggregates, ["customer_id"], counts="purchases")
    enriched = _build_customer_category_stats(
        aggregates, global_log_sum / global_count
    ).attach(features, is_hot=is_hot)

    z_score = F.col("slope") * F.col("size") - F.col("level")
    mean = _smoothed_mean(F.col("own_excess") - z_score, 0.0)
    variance = _smoothed_mean(F.col("own_squares") - z_score**2, 1.0) - mean**2
    surprisals = {
        "amount": (_TAIL_DEGREES_OF_FREEDOM + 1)
        / 2
        * F.log1p((z_score - mean) ** 2 / variance / _TAIL_DEGREES_OF_FREEDOM),
        "category": -F.log(
            _smoothed_mean(F.col("own_in_category") - 1, F.col("sold") / global_count)
        ),
        "time": -F.log(
            _smoothed_mean(
                F.get("own_parts", "part") - 1,
                F.get(F.lit(global_part_counts), "part") / global_count,
            )
        ),
    }
    rounded = [
        _round_score(value).alias(f"{name}_surprise")
        for name, value in surprisals.items()
    ]
    components = {name: F.col(f"{name}_surprise") for name in surprisals}
    main_reason = F.coalesce(
        *[
            F.when(value == F.greatest(*components.values()), name)
            for name, value in components.items()
        ]
    )
    return enriched.select("transaction_id", "customer_id", *rounded).withColumns(
        {
            "anomaly_score": _round_score(sum(components.values())),
            "main_reason": main_reason,
        }
    )
