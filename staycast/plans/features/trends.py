"""Build historical trend and peer-relative features for each employee."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staycast.operators import history, leave, peers
from staycast.plans.inputs import read_panel, read_timesheets, read_timelines
from staycast.settings import LABEL, PANEL_KEY

_DAY_COLUMNS = ("leave_days", "scheduled_days")


def performance_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating change over exactly one and two years per employee-year."""
    panel = read_timelines(spark, data_dir, "perf_score")
    return history.performance_change(panel).drop("perf_score")


def performance_trend(spark: SparkSession, data_dir: str, span: int = 3) -> DataFrame:
    """Compute the rolling mean and slope of ratings over `span` years per employee-year."""
    panel = read_timelines(spark, data_dir, "perf_score")
    return history.performance_trend(panel, span=span).drop("perf_score")


def leave_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute leave days as a share of scheduled days per employee-year."""
    return history.leave_rate(read_panel(spark, data_dir, *_DAY_COLUMNS))


def leave_rate_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each employee's year-over-year change in leave rate."""
    rates = history.leave_rate(read_timelines(spark, data_dir, *_DAY_COLUMNS))
    return history.leave_rate_change(rates).drop(*_DAY_COLUMNS)


def quarterly_leave_rate_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each employee's quarterly leave rate quarter over quarter and year over year."""
    return leave.quarterly_leave_rates(read_timesheets(spark, data_dir))


def leave_rate_vs_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare employee and department leave rates to control for shared effects like flu season."""
    return leave.leave_rate_relative_to_department(read_timesheets(spark, data_dir))


def peer_relative_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating and pay relative to department peers, as standards vary by department."""
    panel = read_panel(
        spark, data_dir, "department", "job_grade", "perf_score", "monthly_pay"
    )
    return peers.with_peer_features(panel).select(*PANEL_KEY, *peers.PEER_FEATURES)


def career_move_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute promotion, department tenure and manager change features per employee-year."""
    panel = read_timelines(spark, data_dir, "department", "job_grade", "manager_id")
    return history.with_career_features(panel).select(
        *PANEL_KEY, *history.CAREER_FEATURES
    )


def team_turnover_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute team turnover per employee-year, as one resignation often leads to others."""
    panel = read_timelines(spark, data_dir, "manager_id", LABEL)
    return peers.with_team_turnover(panel).select(*PANEL_KEY, *peers.TEAM_FEATURES)
