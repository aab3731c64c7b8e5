"""Lists of employees at risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from staycast.operators import retention
from staycast.operators.encoding import TargetEncoder, segment_scores
from staycast.operators.relational import union_all
from staycast.plans.inputs import (
    latest_panel_year,
    read_current_scores,
    read_history,
    read_panel,
    read_scores,
)
from staycast.settings import CATEGORIES, LABEL, PANEL_KEY, Split
from staycast.sources.tables import read_table


def high_risk_employees(
    spark: SparkSession, data_dir: str, overall: int = 100, per_site: int = 10
) -> DataFrame:
    """Return each scorer's highest-risk current employees, company-wide and per site."""
    scores = read_current_scores(spark, data_dir, *CATEGORIES)
    risk_lists = {
        "overall": retention.high_risk_employees(scores, overall, by=["scorer"]),
        "site": retention.high_risk_employees(
            scores, per_site, by=["scorer", "site_code"]
        ),
    }
    combined_df = union_all(
        df.withColumn("list_name", lit(name)) for name, df in risk_lists.items()
    )
    return combined_df.select(
        "scorer", "list_name", "employee_id", "risk_rank", *CATEGORIES, "score"
    )


def department_risk_shortlist(
    spark: SparkSession, data_dir: str, split: Split = Split(), size: int = 5
) -> DataFrame:
    """Shortlist current employees per department by target-encoded site and department rates.

    This is the baseline that a fitted model has to improve on.
    """
    panel = read_panel(spark, data_dir, *CATEGORIES, LABEL)
    current_df = panel.filter(col("yr") == latest_panel_year(spark, data_dir))
    scores = segment_scores(
        TargetEncoder.fit(panel.filter(split.train), CATEGORIES), current_df
    )
    return retention.high_risk_employees(scores, size, by=["department"]).select(
        "department", "risk_rank", "employee_id", "site_code", "score"
    )


def rising_risk_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees newly flagged since the previous year, with their rating and leave changes."""
    newly_flagged = retention.newly_flagged(
        read_scores(spark, data_dir, by_employee=True)
    )
    enriched_df = newly_flagged.join(
        read_history(spark, data_dir), list(PANEL_KEY), "left"
    )
    return enriched_df.select(
        *newly_flagged.columns, "perf_change_1", "leave_rate_change"
    )


def unattended_high_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flagged current employees with no retention action and no exit notice."""
    return retention.flags_without_action(
        read_current_scores(spark, data_dir, "scored_at"),
        read_table(spark, data_dir, "retention_actions", ["employee_id", "acted_at"]),
        read_table(spark, data_dir, "exit_notices", ["employee_id", "exit_date"]),
    )
