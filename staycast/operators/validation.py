"""Data quality checks that find panel rows, labels and codes unsuitable for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lag,
    lit,
    when,
    year,
)

from staycast.functions.text import ascii_lower, trim_whitespace
from staycast.operators.changes import labels_from_notices
from staycast.operators.history import lag_by_period, history_window
from staycast.operators.relational import null_safe_join
from staycast.settings import LABEL, PANEL_KEY
from staycast.sources.scratch import materialize

RATING_SCALE = (1, 5)


def check_panel(
    panel: DataFrame, employees: DataFrame, sites: DataFrame, departments: DataFrame
) -> DataFrame:
    """Add `broken_rules`, the validation rules each row fails. A null alone is not a violation."""
    employee_lookup = employees.select(
        "employee_id", "hire_date", lit(True).alias("employee_listed")
    )
    enriched = panel.join(employee_lookup, "employee_id", "left").withColumns(
        {
            "previous_yr": lag("yr").over(history_window()),
            "previous_label": lag_by_period(LABEL),
        }
    )
    for flag_col, lookup in {
        "site_listed": sites.select("site_code"),
        "department_listed": departments.select("department"),
        "manager_absent": materialize(_find_missing_managers(panel)),
    }.items():
        enriched = null_safe_join(
            enriched, lookup.withColumn(flag_col, lit(True)), lookup.columns
        )
    violations = array_compact(
        array(
            *[when(condition, name) for name, condition in _validation_rules().items()]
        )
    )
    return enriched.select(*panel.columns, violations.alias("broken_rules"))


def explode_violations(checked_panel: DataFrame) -> DataFrame:
    """Explode the output of `check_panel` into one row per rule violation."""
    return checked_panel.select(
        *PANEL_KEY, explode("broken_rules").alias("rule_name"), "seq"
    )


def find_label_conflicts(labelled: DataFrame, notices: DataFrame) -> DataFrame:
    """Return rows whose recorded label differs from the label derived from exit notices."""
    relabelled = labels_from_notices(
        labelled.withColumnRenamed(LABEL, "recorded"), notices
    )
    finding = when(col("recorded") == 0, "unlabelled_resignation")
    finding = finding.when(isnull("notice_id"), "no_notice").otherwise("other_exit")
    return (
        relabelled.filter(col("recorded") != col(LABEL))
        .withColumns({LABEL: col("recorded"), "finding": finding})
        .select(*PANEL_KEY, LABEL, "finding", "notice_id", "exit_date")
    )


def suggest_code_corrections(
    observed_codes: DataFrame, reference_codes: DataFrame
) -> DataFrame:
    """Count occurrences of codes missing from `reference_codes` and suggest corrections.

    Both DataFrames have `feature` and `category` columns. Codes are trimmed and matched exactly,
    falling back to a case-insensitive match if exactly one reference code matches.
    """
    join_keys = ["feature", "category"]
    unknown_codes = (
        observed_codes.filter(isnotnull("category"))
        .groupBy(*join_keys)
        .agg(count("*").alias("n_rows"))
        .join(reference_codes, join_keys, "left_anti")
        .withColumn("trimmed", trim_whitespace("category"))
    )
    lowercased = ascii_lower(col("category")).alias("folded")
    exact_lookup = reference_codes.withColumnRenamed("category", "exact").withColumn(
        "trimmed", col("exact")
    )
    case_insensitive_lookup = reference_codes.groupBy("feature", lowercased).agg(
        when(count("*") == 1, F.max("category")).alias("caseless")
    )
    return (
        unknown_codes.withColumn("folded", ascii_lower(col("trimmed")))
        .join(exact_lookup, ["feature", "trimmed"], "left")
        .join(case_insensitive_lookup, ["feature", "folded"], "left")
        .select(*join_keys, "n_rows", coalesce("exact", "caseless").alias("suggestion"))
    )


def _validation_rules() -> dict[str, Column]:
    leave_days = col("leave_days")
    return {
        "unknown_employee": isnull("employee_listed"),
        "unknown_site": isnotnull("site_code") & isnull("site_listed"),
        "unknown_department": isnotnull("department") & isnull("department_listed"),
        "bad_perf": ~col("perf_score").between(*RATING_SCALE),
        "bad_leave": (leave_days < 0) | (leave_days > col("scheduled_days")),
        "before_hire": col("yr") < year("hire_date"),
        "year_gap": col("previous_yr") + 1 < col("yr"),
        "after_resignation": col("previous_label") == 1,
        "bad_manager": (col("manager_id") == col("employee_id"))
        | col("manager_absent"),
    }


def _find_missing_managers(panel: DataFrame) -> DataFrame:
    """Return the (`manager_id`, `yr`) pairs that have no matching employee row in the panel."""
    unpivoted_ids = panel.unpivot("yr", ["employee_id", "manager_id"], "role", "person")
    return (
        unpivoted_ids.filter(isnotnull("person"))
        .groupBy(col("person").alias("manager_id"), "yr")
        .agg(bool_and(col("role") == "manager_id").alias("absent"))
        .filter("absent")
        .drop("absent")
    )
