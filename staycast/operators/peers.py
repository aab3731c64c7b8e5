"""Compute exact peer-comparison features for peer groups of any size.

Statistics are derived from aggregated counts and joined back, so a whole group is never shuffled
to a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, greatest, nullif, try_divide, when

from staycast.functions.numbers import finite
from staycast.functions.scoring import is_labelled, label_counts
from staycast.operators.history import lag_by_period
from staycast.operators.relational import null_safe_join, with_running_totals
from staycast.session import map_concurrently
from staycast.settings import LABEL
from staycast.sources.scratch import materialize

PEER_FEATURES = ("perf_percentile", "peer_median_pay", "pay_ratio")
TEAM_FEATURES = ("teammates", "teammates_resigned", "team_turnover", "manager_resigned")


def mid_percentiles(
    rows: DataFrame, by: Sequence[str], value: str, name: str
) -> DataFrame:
    """Compute each distinct value's percentile rank within its group, counting ties as half."""
    percentile = (col("running_n") - col("n") / 2) / col("total_n")
    return _cumulative_value_counts(rows, by, value).select(
        *by, value, percentile.alias(name)
    )


def exact_medians(
    rows: DataFrame, by: Sequence[str], value: str, name: str
) -> DataFrame:
    """Compute the exact median per group, averaging the two middle values for even counts."""
    n_below = col("running_n") - col("n")
    n_above = col("total_n") - col("running_n")
    is_middle = 2 * greatest(n_below, n_above) <= col("total_n")
    return (
        _cumulative_value_counts(rows, by, value)
        .filter(is_middle)
        .groupBy(*by)
        .agg(avg(value).alias(name))
    )


def with_peer_features(panel: DataFrame) -> DataFrame:
    """Add `PEER_FEATURES`: rating percentile by department, and pay vs. department-grade median."""
    panel = materialize(panel.withColumn("perf_score", finite("perf_score")))
    department_keys = ["yr", "department"]
    grade_keys = [*department_keys, "job_grade"]
    aggregations = [
        partial(
            mid_percentiles, panel, department_keys, "perf_score", "perf_percentile"
        ),
        partial(exact_medians, panel, grade_keys, "monthly_pay", "peer_median_pay"),
    ]
    percentiles, medians = map_concurrently(
        panel.sparkSession, lambda aggregate: materialize(aggregate()), aggregations
    )
    with_percentiles = null_safe_join(
        panel, percentiles, [*department_keys, "perf_score"]
    )
    pay_ratio = try_divide("monthly_pay", "peer_median_pay")
    return null_safe_join(with_percentiles, medians, grade_keys).withColumn(
        "pay_ratio", pay_ratio
    )


def with_team_turnover(panel: DataFrame) -> DataFrame:
    """Add `TEAM_FEATURES`: resignations of last year's manager and their other direct reports.

    Last year's labels record who resigned during this year, so these features are known by year
    end and do not leak future information.
    """
    manager = nullif("manager_id", "employee_id")
    lagged = materialize(
        panel.withColumns(
            {"leader": lag_by_period(manager), "own": lag_by_period(LABEL)}
        )
    )
    team_keys = ["leader", "yr"]
    next_year = (col("yr") + 1).alias("yr")
    teams = lagged.filter(manager.isNotNull()).groupBy(
        manager.alias("leader"), next_year
    )
    manager_outcomes = lagged.filter(is_labelled()).select(
        col("employee_id").alias("leader"),
        next_year,
        (col(LABEL) == 1).alias("manager_resigned"),
    )
    team_outcomes = materialize(
        teams.agg(*label_counts()).join(manager_outcomes, team_keys, "left")
    )

    n_teammates = col("n") - when(is_labelled("own"), 1).otherwise(0)
    n_resigned = col("leavers") - when(col("own") == 1, 1).otherwise(0)
    return null_safe_join(lagged, team_outcomes, team_keys).select(
        *panel.columns,
        n_teammates.alias("teammates"),
        n_resigned.alias("teammates_resigned"),
        try_divide(n_resigned, n_teammates).alias("team_turnover"),
        "manager_resigned",
    )


def _cumulative_value_counts(
    rows: DataFrame, by: Sequence[str], value: str
) -> DataFrame:
    counts = (
        rows.filter(col(value).isNotNull())
        .groupBy(*by, value)
        .agg(count("*").alias("n"))
    )
    return with_running_totals(counts, by, [value], ["n"])
