"""Daily transaction count forecasts per category.

A forecast is the product of the category's recent level, a day-of-week factor and a seasonal factor from the
same weeks a year earlier. Both factors are estimated across all categories, since most categories have
too few daily transactions for estimates of their own.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import is_non_empty
from tillhouse.models.evaluation import EvaluationResult
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse import dated_transactions

_YEAR_DAYS = 52 * 7

# The level is an exponentially weighted average over this many weeks, with a two-week half-life.
_LEVEL_WEEKS = 12
_WEEK_WEIGHTS = 0.5 ** (np.arange(_LEVEL_WEEKS) / 2)

# Pseudo-counts, in transactions, that shrink each factor towards 1.
_WEEKDAY_PRIOR = 20
_SEASON_PRIOR = 2000


def _compute_seasonal_factors(
    daily_totals: np.ndarray, horizon_days: int
) -> np.ndarray:
    """Return each forecast day's factor. ``daily_totals[n]`` counts all transactions n + 1 days before the cutoff."""
    last_year = daily_totals[:_YEAR_DAYS][::-1]
    weekday_totals = last_year.reshape(-1, 7).sum(axis=0) + _WEEKDAY_PRIOR
    factors = np.resize(weekday_totals / weekday_totals.mean(), horizon_days)

    year_ago_weekly_means = daily_totals[_YEAR_DAYS:].reshape(-1, 7).mean(axis=1)
    if not year_ago_weekly_means.all():
        return factors
    year_ago_expected = (
        np.average(year_ago_weekly_means, weights=_WEEK_WEIGHTS) * factors.sum()
    )
    return (
        factors
        * (last_year[:horizon_days].sum() + _SEASON_PRIOR)
        / (year_ago_expected + _SEASON_PRIOR)
    )


def _compute_level_weights(daily_totals: np.ndarray) -> np.ndarray:
    """Return the per-day weight for each recent week. Weeks with no data in any category get zero weight."""
    weights = _WEEK_WEIGHTS * daily_totals[: 7 * _LEVEL_WEEKS].reshape(-1, 7).any(
        axis=1
    )
    return weights / (7 * weights.sum() or 1)


def forecast_daily_demand(
    transactions: DataFrame, cutoff: date, horizon_days: int = 28
) -> EvaluationResult:
    """Return forecast, actual and baseline transaction counts per category and day, starting at ``cutoff``.

    The baseline is the category's daily average over the ``horizon_days`` days before the cutoff.
    """
    day, count = F.col("day"), F.col("count")
    dated = dated_transactions(
        transactions.filter(is_non_empty("category"))
    ).withColumn("day", F.datediff("date", F.lit(cutoff)))
    daily_counts = materialize(
        dated.filter(day < horizon_days).groupBy("category", "day").count()
    )
    history = daily_counts.filter(day < 0)

    daily_totals = np.zeros(_YEAR_DAYS + 7 * _LEVEL_WEEKS)
    for offset, total in (
        history.filter(day >= -len(daily_totals)).groupBy("day").sum("count").collect()
    ):
        daily_totals[-offset - 1] = total

    weight = F.get(
        F.lit(_compute_level_weights(daily_totals).tolist()),
        F.floor((-day - 1) / 7).cast("int"),
    )
    levels = history.groupBy("category").agg(
        F.zeroifnull(F.sum(count * weight)).alias("level"),
        (F.sum(F.when(day >= -horizon_days, count).otherwise(0)) / horizon_days).alias(
            "baseline"
        ),
    )
    forecast_days = levels.select(
        "*",
        F.posexplode(
            F.lit(_compute_seasonal_factors(daily_totals, horizon_days).tolist())
        ).alias("day", "factor"),
    )
    forecasts = materialize(
        forecast_days.join(
            daily_counts.filter(day >= 0), ["category", "day"], "left"
        ).select(
            "category",
            F.date_add(F.lit(cutoff), day).alias("forecast_date"),
            F.round(F.col("level") * F.col("factor"), 6).alias("forecast"),
            "baseline",
            F.zeroifnull(count).alias("actual_transactions"),
        )
    )
    errors = forecasts.agg(
        *[
            F.sum((F.col(name) - F.col("actual_transactions")) ** 2).alias(
                f"{name}_squared_error"
            )
            for name in ("forecast", "baseline")
        ]
    )
    return EvaluationResult(forecasts, "forecast", errors.first().asDict())
