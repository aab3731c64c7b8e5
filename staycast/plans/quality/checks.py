"""Rule validation, cross-table reconciliation and drift checks for the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, size, try_divide, when

from staycast.functions.numbers import finite
from staycast.operators import leave, profiling, validation
from staycast.operators.changes import NOTICE_COLUMNS
from staycast.operators.relational import stack_categories, union_all
from staycast.plans.inputs import (
    read_labelled_panel,
    read_panel,
    read_timesheets,
    read_timelines,
)
from staycast.settings import CATEGORIES, HISTORY_INPUTS, Split
from staycast.sources.schemas import TABLE_SCHEMAS
from staycast.sources.tables import read_table
from staycast.sources.versions import new_version


def validate_panel(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return rule violations per panel row: unknown codes, invalid values, inconsistent history.

    Writes the full `panel`, partitioned into `verdict=passed` and `verdict=quarantined`, and
    `rule_counts` per rule and year.
    """
    validated_df = validation.check_panel(
        read_timelines(spark, data_dir, *TABLE_SCHEMAS["staff_years"].names),
        read_table(spark, data_dir, "employees", ["employee_id", "hire_date"]),
        read_table(spark, data_dir, "sites", ["site_code"]),
        read_table(spark, data_dir, "departments", ["department"]),
    )
    verdict = when(size("broken_rules") == 0, "passed").otherwise("quarantined")
    with new_version(spark, output) as version:
        written_df = version.write(
            "panel", validated_df.withColumn("verdict", verdict), ["verdict"]
        )
        violations = validation.explode_violations(
            written_df.filter(col("verdict") == "quarantined")
        )
        version.write("rule_counts", violations.groupBy("rule_name", "yr").count())
    return violations


def reconcile_leave_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employee-years where the panel's leave total differs from the monthly timesheet sum.

    `status` is 'differs', or 'no_sheets' or 'no_panel_row' when one side is missing.
    """
    panel = read_panel(spark, data_dir, "leave_days", "scheduled_days")
    return leave.find_leave_mismatches(panel, read_timesheets(spark, data_dir))


def audit_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels that conflict with exit notices, since training treats labels as ground truth.

    `finding` is 'unlabelled_resignation' for a negative label with a resignation notice. For a
    positive label it is 'no_notice', or 'other_exit' if the notice gives another reason.
    """
    notices = read_table(spark, data_dir, "exit_notices", NOTICE_COLUMNS)
    return validation.find_label_conflicts(
        read_labelled_panel(spark, data_dir), notices
    )


def suggest_code_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unknown site and department codes with their likely match in the lookup tables.

    Each misspelling is encoded as a separate category, which dilutes the correct category's rate.
    """
    lookups = {"sites": ["site_code"], "departments": ["department"]}
    valid_codes = union_all(
        stack_categories(read_table(spark, data_dir, table, columns), columns)
        for table, columns in lookups.items()
    )
    observed_codes = stack_categories(
        read_panel(spark, data_dir, *CATEGORIES), CATEGORIES
    )
    return validation.suggest_code_corrections(observed_codes, valid_codes)


def feature_drift(
    spark: SparkSession, data_dir: str, split: Split = Split()
) -> DataFrame:
    """Measure feature drift between the training period and each later year.

    Ratings are binned by half points and leave rates by whole percent. A population stability
    index (PSI) above about 0.25 usually indicates that the model needs retraining.
    """
    categories = (*CATEGORIES, "job_family")
    bins = {
        **{name: col(name) for name in categories},
        "perf_score": floor(2 * finite("perf_score")),
        "leave_rate": floor(try_divide(100.0 * col("leave_days"), "scheduled_days")),
    }
    panel = read_panel(spark, data_dir, *categories, *HISTORY_INPUTS)
    return profiling.population_stability(panel, bins, split.train_end)
