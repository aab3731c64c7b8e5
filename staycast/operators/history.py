"""Lag and window features computed from each employee's history.

Input has one row per key and period, so each window partition holds only one employee's years.
Periods are matched by value: a missing year yields null rather than an earlier row's value.
Features never use future data, and all windows share one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lead,
    regr_slope,
    struct,
    try_divide,
    try_subtract,
    when,
)

from staycast.functions.numbers import finite

CHANGE_FEATURES = ("perf_change_1", "perf_change_2", "leave_rate_change")
CAREER_FEATURES = (
    "promotions",
    "years_since_promotion",
    "years_in_department",
    "manager_changed",
)

# Lookback period of `history_features`, in years.
HISTORY_YEARS = 2

Key = str | Sequence[str]


def history_window(key: Key = "employee_id", period: str = "yr") -> WindowSpec:
    """Return a window partitioned by `key` and ordered by `period`."""
    return Window.partitionBy(key if isinstance(key, str) else list(key)).orderBy(
        period
    )


def lag_by_period(
    value: Column | str, periods: int = 1, key: Key = "employee_id", period: str = "yr"
) -> Column:
    """Return the value exactly `periods` periods earlier, or null if the key has no such row."""
    window = history_window(key, period)
    candidates = [
        when(
            try_subtract(period, F.lag(period, offset).over(window)) == periods,
            F.lag(value, offset).over(window),
        )
        for offset in range(1, periods + 1)
    ]
    return coalesce(*candidates)


def next_year_value(value: Column | str) -> Column:
    """Return the employee's value for the following year, or null if that year is missing."""
    gap = try_subtract(lead("yr").over(history_window()), "yr")
    return when(gap == 1, lead(value).over(history_window()))


def performance_change(
    df: DataFrame,
    key: Key = "employee_id",
    period: str = "yr",
    rating_col: str = "perf_score",
    lags: Sequence[int] = (1, 2),
) -> DataFrame:
    """Add `perf_change_<k>`: the current rating minus the rating `k` periods earlier."""
    rating = finite(rating_col)
    return df.withColumns(
        {
            f"perf_change_{lag}": rating - lag_by_period(rating, lag, key, period)
            for lag in lags
        }
    )


def performance_trend(
    df: DataFrame,
    key: Key = "employee_id",
    period: str = "yr",
    rating_col: str = "perf_score",
    span: int = 3,
) -> DataFrame:
    """Add the count, mean and least-squares slope of the ratings in the last `span` periods."""
    rating = finite(rating_col)
    rolling_window = history_window(key, period).rangeBetween(1 - span, 0)
    return df.withColumns(
        {
            "n_points": count(rating).over(rolling_window).cast("int"),
            "perf_mean": avg(rating).over(rolling_window),
            "perf_slope": regr_slope(rating, period).over(rolling_window),
        }
    )


def leave_rate(
    df: DataFrame, leave_col: str = "leave_days", scheduled_col: str = "scheduled_days"
) -> DataFrame:
    """Add `leave_rate`: leave days divided by scheduled days, or null if none were scheduled."""
    return df.withColumn("leave_rate", try_divide(leave_col, scheduled_col))


def leave_rate_change(
    df: DataFrame,
    key: Key = "employee_id",
    period: str = "yr",
    rate_col: str = "leave_rate",
    lags: Sequence[int] = (1,),
) -> DataFrame:
    """Add `rate_change_<k>`: the current leave rate minus the rate `k` periods earlier."""
    return df.withColumns(
        {
            f"rate_change_{lag}": col(rate_col)
            - lag_by_period(rate_col, lag, key, period)
            for lag in lags
        }
    )


def history_features(panel_df: DataFrame, key: Key = "employee_id") -> DataFrame:
    """Add `leave_rate` and the `CHANGE_FEATURES`. Shared by training and all scoring paths."""
    features_df = leave_rate_change(performance_change(leave_rate(panel_df), key), key)
    return features_df.withColumnRenamed("rate_change_1", "leave_rate_change")


def with_career_features(panel_df: DataFrame) -> DataFrame:
    """Add the `CAREER_FEATURES`: promotion history, department tenure and a manager change flag."""
    is_promoted = col("job_grade") > lag_by_period("job_grade")
    previous = lag_by_period(struct("department"))
    same_department = previous.isNotNull() & previous["department"].eqNullSafe(
        col("department")
    )
    events_df = panel_df.select(
        "*",
        when(is_promoted, col("yr")).alias("promoted_in"),
        when(~same_department, col("yr")).alias("arrived_in"),
        (col("manager_id") != lag_by_period("manager_id")).alias("manager_changed"),
    )
    cumulative_window = history_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return events_df.select(
        *panel_df.columns,
        count("promoted_in").over(cumulative_window).alias("promotions"),
        (col("yr") - F.max("promoted_in").over(cumulative_window)).alias(
            "years_since_promotion"
        ),
        (col("yr") - F.max("arrived_in").over(cumulative_window) + 1).alias(
            "years_in_department"
        ),
        "manager_changed",
    )
