"""Streaming jobs over timesheets: department leave rates and employee leave alerts."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    struct,
    try_divide,
    year,
)

from staycast.operators.history import lag_by_period, leave_rate
from staycast.operators.leave import SHEET_KEY, SHEET_VALUES, has_valid_days
from staycast.sources.scratch import cached, output_folder
from staycast.sources.tables import stream_table
from staycast.streaming.runner import TriggerConfig, run_stream
from staycast.streaming.sinks import IncrementalTotals, UpsertTable
from staycast.streaming.state import with_recent_periods

BASELINE_MONTHS = 3
ALERT_RATE_INCREASE = Fraction(1, 4)

_RATES_SCHEMA = (
    "department string, month_start date, staff bigint, leave_days bigint, scheduled_days bigint,"
    " leave_rate double, rate_change double"
)
_ALERTS_SCHEMA = (
    "employee_id bigint, month_start date, department string, leave_rate double,"
    " baseline_rate double, stands boolean"
)


def stream_department_leave_rate(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain each department's leave rate and month-over-month change in `<output>/rates`.

    A corrected timesheet replaces the previous version, even if the department has changed.
    """
    output = output_folder(spark, output)
    timesheets_df = _stream_timesheets(spark, data_dir, pace)
    timesheets_table = UpsertTable(
        spark,
        f"{output}/sheets",
        timesheets_df.schema.toDDL(),
        SHEET_KEY,
        ["sheet_id"],
        "month_start",
    )
    rates_table = UpsertTable(
        spark, f"{output}/rates", _RATES_SCHEMA, keys=["department", "month_start"]
    )
    aggregator = IncrementalTotals(
        rows=timesheets_table,
        totals=rates_table,
        measures=["staff", "leave_days", "scheduled_days"],
        contribution=lambda df: df.filter(has_valid_days(df)).withColumn(
            "staff", lit(1)
        ),
        finish=_with_monthly_change,
    )
    run_stream(timesheets_df, aggregator.absorb, output, pace)
    return rates_table.read()


def stream_leave_jump_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Alert when an employee's monthly leave rate exceeds their prior three-month rate by over 0.25.

    Alerts are stored in `<output>/alerts`. An alert invalidated by a correction is retracted by
    setting `stands` to false. Returns the active alerts.
    """
    output = output_folder(spark, output)
    value_columns = ["month_start", *SHEET_VALUES]
    timesheets_df = _stream_timesheets(spark, data_dir, pace).withColumn(
        "month", _month_number()
    )
    history_df = with_recent_periods(
        timesheets_df, "month", "sheet_id", value_columns, BASELINE_MONTHS, block=12
    )
    alerts_table = UpsertTable(
        spark, f"{output}/alerts", _ALERTS_SCHEMA, SHEET_KEY, period="month_start"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(_compare_with_baseline(batch_df)) as evaluated_df:
            stored_df = alerts_table.read(
                batch_id, matching=evaluated_df.select(*SHEET_KEY)
            )
            alert = struct(*stored_df.columns)
            is_or_was_active = col("stands") | col("known.stands")
            previous_df = stored_df.select(*SHEET_KEY, alert.alias("known"))
            joined_df = evaluated_df.join(previous_df, list(SHEET_KEY), "left")
            alerts_table.upsert(
                joined_df.filter(is_or_was_active & ~alert.eqNullSafe(col("known"))),
                batch_id,
            )

    run_stream(history_df, process_batch, output, pace)
    return alerts_table.read().filter("stands").drop("stands")


def _stream_timesheets(
    spark: SparkSession, data_dir: str, pace: TriggerConfig
) -> DataFrame:
    columns = [*SHEET_KEY, "sheet_id", *SHEET_VALUES]
    timesheets_df = stream_table(spark, data_dir, "timesheets", columns, pace.max_files)
    return timesheets_df.filter(isnotnull("employee_id"))


def _month_number() -> Column:
    return 12 * year("month_start") + F.month("month_start") - 1


def _with_monthly_change(sums: DataFrame) -> DataFrame:
    change = col("leave_rate") - lag_by_period(
        "leave_rate", key="department", period="month"
    )
    return (
        leave_rate(sums)
        .withColumn("month", _month_number())
        .withColumn("rate_change", change)
    )


def _compare_with_baseline(history_df: DataFrame) -> DataFrame:
    current_month, *baseline_months = [
        col("recent")[lag] for lag in range(BASELINE_MONTHS + 1)
    ]
    all_months_valid = lit(True)
    for month in (current_month, *baseline_months):
        all_months_valid &= has_valid_days(month) & (month["scheduled_days"] > 0)

    leave = current_month["leave_days"]
    scheduled = current_month["scheduled_days"]
    base_leave = sum(month["leave_days"].cast("bigint") for month in baseline_months)
    base_scheduled = sum(
        month["scheduled_days"].cast("bigint") for month in baseline_months
    )
    # Cross-multiply integers, as floating-point error can make an increase of exactly 1/4 look larger.
    exact_leave = leave.cast("decimal(10)")
    exact_scheduled = scheduled.cast("decimal(10)")
    scaled_increase = (
        exact_leave * base_scheduled - exact_scheduled * base_leave
    ) * ALERT_RATE_INCREASE.denominator
    exceeds_threshold = (
        scaled_increase
        > exact_scheduled * base_scheduled * ALERT_RATE_INCREASE.numerator
    )
    return history_df.select(
        "employee_id",
        current_month["month_start"].alias("month_start"),
        current_month["department"].alias("department"),
        try_divide(leave, scheduled).alias("leave_rate"),
        try_divide(base_leave, base_scheduled).alias("baseline_rate"),
        coalesce(all_months_valid & exceeds_threshold, lit(False)).alias("stands"),
    )
