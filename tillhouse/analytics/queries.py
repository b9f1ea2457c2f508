"""Entry points that run each report against a snapshot directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import (
    amounts,
    baskets,
    customers,
    lifecycle,
    periods,
    rankings,
    sketches,
    timelines,
)
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.snapshot import profiles, transactions


def spend_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up spending, large transactions and distinct customers by day, month, year and overall."""
    return periods.compute_calendar_rollup(transactions(spark, data_dir))


def category_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each category's yearly spending into one column per month."""
    return periods.pivot_by_month(transactions(spark, data_dir))


def category_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's month-over-month and year-over-year ratios and its share of monthly spending."""
    return periods.compute_monthly_growth(transactions(spark, data_dir))


def customer_spending_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by spending, with the cumulative share of total spending at each rank."""
    return rankings.spending_rank(
        profiles(spark, data_dir), transactions(spark, data_dir)
    )


def top_customers_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by spending in each category."""
    return rankings.get_top_customers(
        profiles(spark, data_dir), transactions(spark, data_dir)
    )


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return rankings.compute_rfm_scores(transactions(spark, data_dir))


def customer_running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with the customer's cumulative and rolling 30-day spending."""
    return timelines.compute_running_spend(transactions(spark, data_dir))


def shopping_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's transactions into visits, splitting on gaps longer than 30 minutes."""
    return timelines.sessionize_visits(transactions(spark, data_dir))


def transaction_profile_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction to the profile version valid as of the transaction date."""
    return timelines.profiles_as_of(
        profiles(spark, data_dir), transactions(spark, data_dir)
    )


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and spending by monthly signup cohort and months since signup."""
    return lifecycle.compute_cohort_retention(
        profiles(spark, data_dir), transactions(spark, data_dir)
    )


def signup_to_first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversions and time to first purchase by signup month."""
    return lifecycle.compute_first_purchase_funnel(
        profiles(spark, data_dir), transactions(spark, data_dir)
    )


def monthly_customer_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and lapsed customers per month."""
    return lifecycle.compute_monthly_lifecycle(transactions(spark, data_dir))


def profile_transaction_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export current profiles left joined to their transactions."""
    target = create_scratch_folder(spark, "detail").uri
    return customers.export_transaction_detail(
        profiles(spark, data_dir), transactions(spark, data_dir), target
    )


def customer_summary_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one JSON document per customer, with spending, top categories and latest purchases."""
    target = create_scratch_folder(spark, "summaries").uri
    return customers.export_summaries(
        profiles(spark, data_dir), transactions(spark, data_dir), target
    )


def email_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customers and spending by email domain, grouping missing and malformed emails separately."""
    return customers.summarize_by_email_domain(
        profiles(spark, data_dir), transactions(spark, data_dir)
    )


def amount_outliers_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions whose amounts are high outliers within their category."""
    return amounts.find_outliers(transactions(spark, data_dir))


def category_typical_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's typical amount range using iterative sigma clipping."""
    return amounts.compute_clipped_stats(transactions(spark, data_dir))


def category_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confidence and lift for category pairs bought by the same customer on the same day."""
    return baskets.compute_pair_affinity(transactions(spark, data_dir))


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent category itemsets in customers' monthly baskets."""
    return baskets.find_frequent_itemsets(transactions(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store HyperLogLog sketches per month and category, then merge them to estimate distinct buyers at each level."""
    sketch_df = sketches.store_customer_sketches(
        transactions(spark, data_dir), create_scratch_folder(spark, "sketches").uri
    )
    return sketches.active_customers(sketch_df)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and upper percentiles of each category's amounts."""
    return sketches.estimate_amount_quantiles(transactions(spark, data_dir))


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter customer IDs in the transaction table using bounded memory."""
    return sketches.find_heavy_hitters(transactions(spark, data_dir))


def audit_sample_by_category(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return a reproducible sample for manual audit, stratified by category and with sampling weights."""
    return sketches.sample_for_audit(transactions(spark, data_dir), seed)
