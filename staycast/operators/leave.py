"""Leave metrics computed from timesheets, which have one row per employee and month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, quarter, trunc, try_divide, when, year

from staycast.operators.history import leave_rate, leave_rate_change
from staycast.operators.relational import distinct_years, null_safe_join
from staycast.settings import PANEL_KEY
from staycast.sources.scratch import materialize

SHEET_KEY = ("employee_id", "month_start")
SHEET_VALUES = ("department", "leave_days", "scheduled_days")


def has_valid_days(timesheet: Column | DataFrame) -> Column:
    """Check that `leave_days` and `scheduled_days` are both non-null and non-negative."""
    return (timesheet["leave_days"] >= 0) & (timesheet["scheduled_days"] >= 0)


def day_sums() -> list[Column]:
    """Return aggregate expressions that sum `leave_days` and `scheduled_days`."""
    return [F.sum(name).alias(name) for name in ("leave_days", "scheduled_days")]


def quarterly_leave_rates(timesheets_df: DataFrame) -> DataFrame:
    """Compute each employee's quarterly leave rate and its change over one and four quarters."""
    quarter_start = trunc("month_start", "quarter").alias("quarter_start")
    quarterly_df = leave_rate(
        timesheets_df.groupBy("employee_id", quarter_start).agg(*day_sums())
    )
    indexed_df = quarterly_df.withColumn(
        "quarter", 4 * year("quarter_start") + quarter("quarter_start")
    )
    return leave_rate_change(indexed_df, period="quarter", lags=(1, 4)).drop("quarter")


def leave_rate_relative_to_department(timesheets_df: DataFrame) -> DataFrame:
    """Divide each employee's yearly leave rate by their departments' rate for the same months."""
    scheduled_df = materialize(timesheets_df.filter(col("scheduled_days") > 0))
    join_keys = ["department", "month_start"]
    rate = F.sum("leave_days") / F.sum("scheduled_days")
    department_rates_df = materialize(
        scheduled_df.groupBy(*join_keys).agg(rate.alias("department_rate"))
    )
    expected_days = F.sum(col("department_rate") * col("scheduled_days"))
    return (
        null_safe_join(scheduled_df, department_rates_df, join_keys)
        .groupBy("employee_id", _sheet_year())
        .agg(
            rate.alias("leave_rate"),
            (expected_days / F.sum("scheduled_days")).alias("expected_rate"),
        )
        .withColumn("leave_ratio", try_divide("leave_rate", "expected_rate"))
    )


def find_leave_mismatches(panel_df: DataFrame, timesheets_df: DataFrame) -> DataFrame:
    """Return employee-years where the panel and timesheets differ, for years with timesheets."""
    timesheet_totals_df = materialize(
        timesheets_df.groupBy("employee_id", _sheet_year()).agg(
            F.sum("leave_days").alias("sheet_leave"),
            F.sum("scheduled_days").alias("sheet_scheduled"),
        )
    )
    panel_totals_df = panel_df.filter(
        col("yr").isin(distinct_years(timesheet_totals_df))
    ).select(
        *PANEL_KEY,
        lit(True).alias("in_panel"),
        col("leave_days").alias("panel_leave"),
        col("scheduled_days").alias("panel_scheduled"),
    )
    same_leave = col("panel_leave").eqNullSafe(col("sheet_leave"))
    same_schedule = col("panel_scheduled").eqNullSafe(col("sheet_scheduled"))
    status = (
        when(col("sheet_leave").isNull(), "no_sheets")
        .when(col("in_panel").isNull(), "no_panel_row")
        .when(~(same_leave & same_schedule), "differs")
    )
    value_cols = ["panel_leave", "panel_scheduled", "sheet_leave", "sheet_scheduled"]
    return (
        panel_totals_df.join(timesheet_totals_df, list(PANEL_KEY), "full")
        .select(*PANEL_KEY, status.alias("status"), *value_cols)
        .filter(col("status").isNotNull())
    )


def _sheet_year() -> Column:
    return year("month_start").cast("bigint").alias("yr")
