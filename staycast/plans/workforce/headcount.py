"""Historical and projected headcount by department."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staycast.operators import workforce
from staycast.plans.inputs import read_timelines
from staycast.settings import LABEL
from staycast.sources.tables import read_table


def headcount_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each department's yearly headcount change into hires, transfers and exit types."""
    return workforce.headcount_movements(
        read_timelines(spark, data_dir, "department", LABEL)
    )


def headcount_projection(
    spark: SparkSession, data_dir: str, years: int = 5
) -> DataFrame:
    """Project each department's headcount from its current level, assuming no new hires."""
    return workforce.project_headcount(
        read_timelines(spark, data_dir, "department"), years
    )


def approx_distinct_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct employee count per department, by quarter and overall."""
    timesheets = read_table(
        spark, data_dir, "timesheets", ["employee_id", "department", "month_start"]
    )
    return workforce.distinct_staff(timesheets)
