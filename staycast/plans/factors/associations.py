"""Analyse individual factors and their interactions over the labelled rows of all years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, when

from staycast.functions.numbers import finite
from staycast.operators import factors
from staycast.plans.inputs import read_history, read_labelled_panel, read_panel
from staycast.settings import CATEGORIES, LABEL
from staycast.sources.tables import read_table

# Risk indicator thresholds.
RATING_MARGIN = 0.45
LEAVE_RATE_MARGIN = 0.03
NEW_HIRE_YEARS = 2
LONG_OVERTIME_HOURS = 250

_ATTRIBUTES = (
    "tenure_years",
    "monthly_pay",
    "overtime_hours",
    "training_hours",
    "commute_km",
)


def factor_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare leavers with stayers on each numeric factor, and correlate it with the label."""
    features = [
        "perf_score",
        "perf_change_1",
        "leave_rate",
        "leave_rate_change",
        *_ATTRIBUTES,
    ]
    return factors.factor_association(
        read_history(spark, data_dir, *_ATTRIBUTES, LABEL), features
    )


def category_information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weight of evidence per category and information value per attribute."""
    yearly_cols = [*CATEGORIES, "job_family"]
    static_cols = ["education", "hire_channel"]
    employees = read_table(spark, data_dir, "employees", ["employee_id", *static_cols])
    df = read_labelled_panel(spark, data_dir, *yearly_cols).join(
        employees, "employee_id", "left"
    )
    return factors.information_value(df, yearly_cols + static_cols)


def factor_decile_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the resignation rate by decile of each factor to expose non-linear effects."""
    features = ["perf_score", *_ATTRIBUTES]
    return factors.attrition_by_decile(
        read_labelled_panel(spark, data_dir, *features), features
    )


def attrition_by_change_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate attrition by rating and leave rate change, with marginal and joint effects."""
    bands = {
        "perf_band": factors.change_band("perf_change_1", RATING_MARGIN),
        "leave_band": factors.change_band("leave_rate_change", LEAVE_RATE_MARGIN),
    }
    return factors.attrition_by_bands(read_history(spark, data_dir, LABEL), bands)


def factor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations to detect collinearity, which dilutes feature importance."""
    features = sorted(["job_grade", "leave_days", "perf_score", *_ATTRIBUTES])
    return factors.factor_correlations(read_panel(spark, data_dir, *features), features)


def risk_factor_combinations(
    spark: SparkSession, data_dir: str, min_leavers: int = 5, min_percent: int = 1
) -> DataFrame:
    """Mine frequent itemsets of site, department, job family and risk indicators among leavers."""
    categories = [*CATEGORIES, "job_family"]
    items = [
        *[concat(lit(f"{name}="), name) for name in categories],
        when(col("tenure_years") < NEW_HIRE_YEARS, "new_hire"),
        when(finite("overtime_hours") > LONG_OVERTIME_HOURS, "long_hours"),
        when(col("perf_change_1") < -RATING_MARGIN, "perf_fell"),
        when(col("leave_rate_change") > LEAVE_RATE_MARGIN, "leave_rose"),
    ]
    df = read_history(
        spark, data_dir, *categories, "tenure_years", "overtime_hours", LABEL
    )
    return factors.frequent_leaver_itemsets(df, items, min_leavers, min_percent)


def tenure_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a life table of resignations and survival probability by tenure per job family."""
    df = read_labelled_panel(spark, data_dir, "job_family", "tenure_years")
    return factors.life_table(df, by=["job_family"])
