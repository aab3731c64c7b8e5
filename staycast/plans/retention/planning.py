"""Retention planning: priorities, budget allocation and treatment effects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from staycast.models import uplift
from staycast.models.features import CORE, JOB
from staycast.models.learners import BoostedTrees
from staycast.models.risk_model import RiskModel
from staycast.operators import calibration, retention, trials
from staycast.operators.relational import latest_per_key
from staycast.plans.inputs import (
    SCORER_YEAR,
    latest_panel_year,
    latest_scored_year,
    read_current_scores,
    read_features,
    read_labelled_scores,
    read_panel,
    read_scores,
)
from staycast.settings import CATEGORIES, LABEL, PANEL_KEY, Split
from staycast.sources.scratch import materialize
from staycast.sources.tables import read_table

_ACTION_COLUMNS = ("action_id", "employee_id", "action_type", "acted_at")


def retention_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank (site, department) segments by flagged current employees to prioritise retention work."""
    scores = read_current_scores(spark, data_dir, *CATEGORIES)
    return retention.retention_priorities(scores, CATEGORIES, by=["scorer"])


def expected_leavers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each department's resignations in the coming year, as a basis for hiring plans.

    Each scorer's current scores are first calibrated on all its earlier outcomes.
    """
    scores = read_scores(spark, data_dir, "department", LABEL)
    is_current = col("yr") == latest_scored_year(spark, data_dir)
    curves = materialize(
        calibration.fit_isotonic(scores.filter(~is_current), ["scorer"])
    )
    calibrated_df = calibration.apply_calibration(
        scores.filter(is_current), curves, ["scorer"]
    )
    return retention.expected_leavers(calibrated_df, ["scorer", "department"])


def cost_optimal_cutoff(
    spark: SparkSession, data_dir: str, split: Split = Split(), months_saved: int = 6
) -> DataFrame:
    """Tune each scorer's cutoff for net savings instead of F-beta and evaluate it on the test set.

    A retention offer costs one month's pay. If the employee would have resigned, it saves an
    average of `months_saved` months of pay in hiring and training costs.
    """
    pay = read_panel(spark, data_dir, "monthly_pay")
    scores = read_labelled_scores(spark, data_dir).join(pay, list(PANEL_KEY))
    eval_df = scores.filter(split.valid | split.test)
    return retention.max_savings_cutoffs(
        eval_df, months_saved, split.valid, by=["scorer"]
    )


def approx_capacity_cutoff(
    spark: SparkSession, data_dir: str, capacity: float = 0.05
) -> DataFrame:
    """Estimate each site's score cutoff given `capacity`, the fraction of employees HR can meet."""
    scores = read_scores(spark, data_dir, "site_code")
    return retention.capacity_cutoffs(scores, [*SCORER_YEAR, "site_code"], capacity)


def retention_budget_allocation(
    spark: SparkSession, data_dir: str, percent: int = 5
) -> DataFrame:
    """Allocate a percentage of monthly payroll to current employees in descending order of risk.

    Each offer costs one month's pay. Allocation stops at the first offer that exceeds the
    remaining budget rather than skipping it.
    """
    is_current = col("yr") == latest_scored_year(spark, data_dir)
    pay = read_panel(spark, data_dir, "monthly_pay").filter(is_current)
    candidates = (
        read_scores(spark, data_dir).filter(is_current).join(pay, list(PANEL_KEY))
    )
    return retention.allocate_budget(candidates, percent, by=["scorer"])


def retention_action_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare resignations per action type against untreated employees with the same risk flag."""
    actions = read_table(
        spark, data_dir, "retention_actions", [*_ACTION_COLUMNS, "action_cost"]
    )
    return retention.action_outcomes(read_labelled_scores(spark, data_dir), actions)


def retention_trial_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the intention-to-treat effect of each action type from the randomised trial.

    Employees are analysed by their latest arm assignment of the year, regardless of later actions.
    """
    assignments = read_table(
        spark, data_dir, "retention_trial", [*PANEL_KEY, "draw_id", "arm"]
    )
    latest_assignments = latest_per_key(assignments, PANEL_KEY, ["draw_id"])
    outcomes = latest_assignments.join(
        read_panel(spark, data_dir, LABEL), list(PANEL_KEY)
    )
    return trials.trial_effects(outcomes, uplift.TREATMENTS, uplift.NO_TREATMENT)


def retention_action_uplift(
    spark: SparkSession,
    data_dir: str,
    first_action_year: int = 2023,
    trees: BoostedTrees = BoostedTrees(),
    min_cases: int = 30,
) -> DataFrame:
    """Recommend the action with the largest estimated risk reduction for each current employee.

    The baseline model is fitted on pre-treatment outcomes, from before `first_action_year`. Later
    outcomes are used to estimate each action's uplift over that baseline. Actions with fewer than
    `min_cases` outcomes are not recommended.
    """
    features_df = materialize(
        read_features(spark, data_dir, LABEL, features=CORE + JOB)
    )
    actions = read_table(spark, data_dir, "retention_actions", _ACTION_COLUMNS)
    is_pre_treatment = col("yr") + 1 < first_action_year
    baseline = RiskModel.fit(features_df.filter(is_pre_treatment), CORE + JOB, trees)
    history_df = uplift.with_treatment(
        baseline.score(features_df.filter(~is_pre_treatment)), actions
    )
    current_df = features_df.filter(col("yr") == latest_panel_year(spark, data_dir))
    return uplift.recommend_treatments(
        history_df, baseline.score(current_df), min_cases
    )
