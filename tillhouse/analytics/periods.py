"""Spending aggregates by day, month and year."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.feeds import DATE_PARTS
from tillhouse.functions import dates, money
from tillhouse.operators.groups import add_placeholder_rows
from tillhouse.operators.sizing import repartition_by_keys
from tillhouse.operators.skew import build_hot_key_predicate
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse import dated_transactions

_ROLLUP_LEVELS = {
    "day": DATE_PARTS,
    "month": DATE_PARTS[:2],
    "year": DATE_PARTS[:1],
    "all": (),
}


def _flag_first_purchases(transactions: DataFrame) -> DataFrame:
    """Return one row per customer and day, flagging the customer's first purchase day in each period.

    Unlike distinct counts, the 0/1 ``first_in_<level>`` flags are additive: they sum to a period's customer count,
    so one shuffle by customer serves all rollup levels. To limit skew, hot keys are deduplicated to one row
    per day before that shuffle.
    """
    purchases = transactions.filter(F.col("customer_id") != "").select(
        "customer_id", *DATE_PARTS
    )
    is_hot_key = build_hot_key_predicate(purchases, ["customer_id"])
    deskewed = purchases.filter(~is_hot_key).unionByName(
        purchases.filter(is_hot_key).distinct()
    )
    window = Window.partitionBy("customer_id").orderBy(*DATE_PARTS)
    lag_cols = {
        f"previous_{name}": F.lag(name).over(window) for name in purchases.columns
    }
    with_lag = repartition_by_keys(deskewed, transactions, "customer_id").withColumns(
        lag_cols
    )

    def is_first_in_period(level: str) -> Column:
        key_cols = ["customer_id", *_ROLLUP_LEVELS[level]]
        return reduce(
            or_,
            [~F.col(name).eqNullSafe(F.col(f"previous_{name}")) for name in key_cols],
        )

    flags = [
        is_first_in_period(level).cast("int").alias(f"first_in_{level}")
        for level in _ROLLUP_LEVELS
    ]
    return with_lag.filter(is_first_in_period("day")).select(*DATE_PARTS, *flags)


def _explode_rollup_levels(daily: DataFrame) -> DataFrame:
    """Explode each day into one row per rollup ``level``, setting the date parts unused by that level to null.

    ``customers`` is the day's contribution to the distinct customer count at that level.
    """
    count_map = F.map_from_arrays(
        F.lit(list(_ROLLUP_LEVELS)),
        F.array(*[f"first_in_{level}" for level in _ROLLUP_LEVELS]),
    )
    levels_by_part = {
        part: [level for level, parts in _ROLLUP_LEVELS.items() if part in parts]
        for part in DATE_PARTS
    }
    date_cols = {
        part: F.when(F.col("level").isin(levels), F.col(part))
        for part, levels in levels_by_part.items()
    }
    return daily.select(
        "*", F.explode(count_map).alias("level", "customers")
    ).withColumns(date_cols)


def compute_calendar_rollup(transactions: DataFrame) -> DataFrame:
    """Roll up spending, large transactions and distinct customers by day, month, year and overall.

    Stored date parts are used as is. ``level`` distinguishes a null in the source data from a subtotal.
    """
    is_large = F.col("is_large_transaction")
    spending = transactions.groupBy(*DATE_PARTS).agg(
        F.count("*").alias("rows"),
        F.sum(money.cents()).alias("cents"),
        F.count_if(is_large).alias("large_rows"),
        F.sum(F.when(is_large, money.cents())).alias("large_cents"),
    )
    metrics = spending.unionByName(
        _flag_first_purchases(transactions), allowMissingColumns=True
    )
    daily = metrics.groupBy(*DATE_PARTS).agg(
        *[F.sum(name).alias(name) for name in metrics.drop(*DATE_PARTS).columns]
    )
    return (
        add_placeholder_rows(_explode_rollup_levels(daily), "level", ["all"])
        .groupBy("level", *DATE_PARTS)
        .agg(
            F.sum("rows").alias("transactions"),
            money.cents_to_amount(F.sum("cents")).alias("total_amount"),
            F.sum("large_rows").alias("large_transactions"),
            money.cents_to_amount(F.sum("large_cents")).alias("large_amount"),
            F.sum("customers").alias("customers"),
        )
        .fillna(0)
    )


def _sum_monthly_cents(transactions: DataFrame) -> DataFrame:
    by_category_month = dated_transactions(transactions).groupBy(
        "category", dates.month_index("date").alias("month")
    )
    return by_category_month.agg(F.sum(money.cents()).alias("cents"))


def pivot_by_month(transactions: DataFrame) -> DataFrame:
    """Pivot spending per category and year into columns m01 to m12. Months without spending are null."""
    month, cents = F.col("month"), F.col("cents")
    month_cols = [
        money.cents_to_amount(F.sum(F.when(month % 12 == i, cents))).alias(
            f"m{i + 1:02d}"
        )
        for i in range(12)
    ]
    return (
        _sum_monthly_cents(transactions)
        .groupBy("category", F.floor(month / 12).cast("int").alias("calendar_year"))
        .agg(*month_cols, money.cents_to_amount(F.sum("cents")).alias("year_total"))
    )


def compute_monthly_growth(transactions: DataFrame) -> DataFrame:
    """Compute each category's month-over-month and year-over-year ratios and its share of monthly spending.

    A ratio is null if its denominator is missing or zero. Offsets are in calendar months, so gaps are not skipped.
    """
    totals = materialize(_sum_monthly_cents(transactions)).withColumn(
        "total_amount", money.cents_to_amount("cents")
    )
    overall_totals = totals.groupBy("month").agg(
        money.total("total_amount").alias("all_categories")
    )

    def compute_growth(lag_months: int) -> Column:
        baseline_window = (
            Window.partitionBy("category")
            .orderBy("month")
            .rangeBetween(-lag_months, -lag_months)
        )
        return F.try_divide("total_amount", F.max("total_amount").over(baseline_window))

    with_growth = totals.withColumns(
        {"month_growth": compute_growth(1), "year_growth": compute_growth(12)}
    )
    return with_growth.join(overall_totals, "month").select(
        "category",
        dates.month_start("month").alias("month_start"),
        "total_amount",
        "month_growth",
        "year_growth",
        F.try_divide("total_amount", "all_categories").alias("month_share"),
    )
