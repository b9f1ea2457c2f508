"""Customer lifecycle reports: conversion, retention and churn.

Transactions are aggregated to one row per customer and day or month before any join or window, so the
date range bounds the size of every sorted window partition.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import dates, money
from tillhouse.warehouse import dated_transactions, dated_purchases, signups


def compute_cohort_retention(profiles: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute active customers, retention and spending by monthly signup cohort and months since signup."""
    cohorts = signups(profiles).select(
        "customer_id", dates.month_index("signup").alias("cohort")
    )
    cohort_sizes = cohorts.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    activity = (
        dated_transactions(transactions)
        .groupBy("customer_id", dates.month_index("date").alias("month"))
        .agg(F.sum(money.cents()).alias("cents"))
        .join(cohorts, "customer_id")
        .filter(F.col("month") >= F.col("cohort"))
        .groupBy("cohort", "month")
        .agg(
            F.count("*").alias("active_customers"),
            money.cents_to_amount(F.sum("cents")).alias("total_amount"),
        )
    )
    return activity.join(cohort_sizes, "cohort").select(
        dates.month_start("cohort").alias("cohort_month"),
        (F.col("month") - F.col("cohort")).alias("months_since"),
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
        "total_amount",
    )


def compute_first_purchase_funnel(
    profiles: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compute signups, conversions (7-day, 30-day and overall) and median days to first purchase by signup month."""
    purchase_dates = (
        dated_transactions(transactions).select("customer_id", "date").distinct()
    )
    days_since_signup = F.datediff("date", "signup")
    histogram = (
        signups(profiles)
        .join(purchase_dates, "customer_id", "left")
        .groupBy("customer_id", "signup")
        .agg(F.min(F.when(days_since_signup >= 0, days_since_signup)).alias("wait"))
        .groupBy(F.trunc("signup", "month").alias("signup_month"), "wait")
        .count()
    )
    wait_days, count = F.col("wait"), F.col("count")
    buyers = F.sum(F.when(wait_days.isNotNull(), count).otherwise(0))
    window = Window.partitionBy("signup_month")
    cumulative = histogram.withColumns(
        {
            "reached": buyers.over(window.orderBy("wait")),
            "half": buyers.over(window) / 2,
        }
    )
    lower_median = F.min(F.when(F.col("reached") >= F.col("half"), wait_days))
    upper_median = F.min(F.when(F.col("reached") > F.col("half"), wait_days))
    return cumulative.groupBy("signup_month").agg(
        F.sum(count).alias("customers"),
        buyers.alias("buyers"),
        *[
            F.sum(F.when(wait_days <= days, count).otherwise(0)).alias(
                f"buyers_{days}_days"
            )
            for days in (7, 30)
        ],
        ((lower_median + upper_median) / 2).alias("median_wait_days"),
    )


def compute_monthly_lifecycle(transactions: DataFrame) -> DataFrame:
    """Count active (new, retained or returning) and lapsed customers per month."""
    month = F.col("month")
    activity = (
        dated_purchases(transactions)
        .select("customer_id", dates.month_index("date").alias("month"))
        .distinct()
    )
    window = Window.partitionBy("customer_id").orderBy("month")
    with_lag_lead = activity.withColumns(
        {"before": F.lag(month).over(window), "after": F.lead(month).over(window)}
    )

    prev_month = F.col("before")
    status = (
        F.when(prev_month.isNull(), "new")
        .when(prev_month == month - 1, "retained")
        .otherwise("returning")
    )
    churn = F.when(~F.col("after").eqNullSafe(month + 1), "lapsed")
    events = with_lag_lead.select(
        F.stack(F.lit(2), month, status, month + 1, churn).alias("month", "move")
    ).dropna()

    def count_customers(event_type: str) -> Column:
        return F.count_if(F.col("move") == event_type).alias(f"{event_type}_customers")

    monthly_counts = events.groupBy("month").agg(
        F.count_if(F.col("move") != "lapsed").alias("active_customers"),
        *map(count_customers, ("new", "retained", "returning", "lapsed")),
    )
    # Drop the month after the data ends, in which every customer appears to have lapsed.
    # The unpartitioned window only processes one row per month.
    observed_months = monthly_counts.withColumn(
        "next_month", F.lead(month).over(Window.orderBy("month"))
    ).dropna()
    return observed_months.select(
        dates.month_start("month").alias("month_start"), *monthly_counts.columns[1:]
    )
