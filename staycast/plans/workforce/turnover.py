"""Attrition reports by segment, department hierarchy, reporting line and hire cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staycast.operators import workforce
from staycast.plans.inputs import read_labelled_panel, read_panel, read_timelines
from staycast.settings import CATEGORIES, FIRST_RECORDED_YEAR, LABEL, LAST_ENDED_YEAR
from staycast.sources.tables import read_table


def attrition_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report headcount, leavers and attrition rate by year, site and department, with subtotals."""
    levels = {"site": "site_code", "department": "department"}
    return workforce.attrition_by_segment(
        read_labelled_panel(spark, data_dir, *CATEGORIES), levels
    )


def standardised_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each department's attrition with that expected for its job family and tenure mix.

    Raw rates can mislead: a department with many new hires has a high rate even when it is healthy.
    """
    strata = ["job_family", "tenure_years"]
    panel = read_labelled_panel(spark, data_dir, "department", *strata)
    return workforce.standardised_attrition(panel, ["department"], strata)


def regretted_attrition(
    spark: SparkSession, data_dir: str, top_rating: float = 4.0
) -> DataFrame:
    """Report attrition of top performers, the most valuable to retain, by year and department."""
    panel = read_labelled_panel(
        spark, data_dir, "department", "perf_score", "monthly_pay"
    )
    return workforce.regretted_attrition(panel, ["yr", "department"], top_rating)


def returning_leavers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rehire counts, time to rehire and pay on return, by exit year and job family.

    Recent years are right-censored: their leavers have had less time to return.
    """
    panel = read_timelines(spark, data_dir, "job_family", "monthly_pay", LABEL)
    return workforce.returning_leavers(panel, ["yr", "job_family"])


def department_tree_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up headcount and resignations so that each department includes all its descendants."""
    hierarchy = read_table(
        spark, data_dir, "departments", ["department", "parent_department"]
    )
    panel = read_labelled_panel(spark, data_dir, "department")
    return workforce.department_tree_attrition(panel, hierarchy)


def reporting_line_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count resignations among each manager's direct and indirect reports."""
    return workforce.reporting_line_attrition(
        read_panel(spark, data_dir, "manager_id", LABEL)
    )


def hire_cohort_retention(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_RECORDED_YEAR,
    last_year: int = LAST_ENDED_YEAR,
) -> DataFrame:
    """Track retained employees, resignations and other exits by hire year and channel."""
    hires = read_table(
        spark, data_dir, "employees", ["employee_id", "hire_date", "hire_channel"]
    )
    columns = ["notice_id", "employee_id", "exit_type", "exit_date"]
    notices = read_table(spark, data_dir, "exit_notices", columns)
    return workforce.cohort_retention(hires, notices, first_year, last_year)
