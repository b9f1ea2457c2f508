"""Anomaly detection for deliveries that load without errors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.sources.scratch import materialize


def detect_volume_anomalies(
    calendar: DataFrame,
    lookback_weeks: int = 8,
    min_weeks: int = 3,
    max_ratio: float = 3,
) -> DataFrame:
    """Return the days in a delivery calendar on which a feed's volume is ``silent``, ``low`` or ``high``.

    A day with no lines is always ``silent``. Volumes have weekly seasonality, so other days are compared with the
    same weekday's median over the previous ``lookback_weeks``, and flagged if off by a factor above ``max_ratio``.
    That median, ``usual_lines``, is null until there are ``min_weeks`` of history.
    """
    weekday_window = Window.partitionBy("feed", F.weekday("landing_date")).orderBy(
        "landing_date"
    )
    history = F.sort_array(
        F.collect_list("data_lines").over(
            weekday_window.rowsBetween(-lookback_weeks, -1)
        )
    )
    size = F.size("earlier")
    median = (
        F.get("earlier", F.shiftright(size - 1, 1))
        + F.get("earlier", F.shiftright(size, 1))
    ) / 2
    line_count = F.col("data_lines")
    baseline = F.col("usual_lines")
    alert = (
        F.when(line_count == 0, "silent")
        .when(line_count * max_ratio < baseline, "low")
        .when(line_count > baseline * max_ratio, "high")
    )
    with_baseline = calendar.withColumn("earlier", history).withColumn(
        "usual_lines", F.when(size >= min_weeks, median)
    )
    with_alerts = with_baseline.select(
        "feed", "landing_date", "data_lines", "usual_lines", alert.alias("alert")
    )
    return with_alerts.dropna(subset="alert")


def find_suspect_files(reconciliation: DataFrame, min_z_score: float = 6) -> DataFrame:
    """Return reconciled files with far more rejected lines than the feed's overall rejection rate predicts.

    ``deviations`` is the binomial z-score, so a small file needs a higher rejection rate than a large one
    to be flagged. This catches swapped columns or a new date format on the first day they appear.
    """
    rejected = F.col("rejected_lines")
    files = materialize(
        reconciliation.select(
            "file_id", (rejected + F.col("loaded_lines")).alias("lines"), rejected
        )
    )
    rejection_rate = files.agg(
        F.zeroifnull(F.try_divide(F.sum(rejected), F.sum("lines")))
    ).first()[0]
    expected = F.col("lines") * rejection_rate
    z_score = F.try_divide(rejected - expected, F.sqrt(expected * (1 - rejection_rate)))
    scored = files.withColumns({"expected_rejects": expected, "deviations": z_score})
    return scored.filter(F.col("deviations") >= min_z_score)
