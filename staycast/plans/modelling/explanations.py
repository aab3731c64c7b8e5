"""Global and per-employee explanations of the boosted tree model.

Given a `model_path`, each job explains that saved model without retraining. Otherwise it first fits
`trees` on the training years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least, lit

from staycast.models import contributions, explain
from staycast.models.features import CORE, EXTENDED, JOB, FeatureSet, SingleClassError
from staycast.models.learners import BoostedTrees
from staycast.models.risk_model import RiskModel, fit_with_cutoff
from staycast.operators.calibration import fit_isotonic
from staycast.plans.inputs import (
    read_current_features,
    read_features,
    read_test_rows,
    read_training_rows,
)
from staycast.settings import LABEL, Split
from staycast.sources.scratch import materialize
from staycast.sources.versions import publish_table

_DEPENDENCE_GRIDS = {
    "perf_change_1": (-1, -0.5, 0, 0.5, 1),
    "leave_rate_change": (-0.06, -0.03, 0, 0.03, 0.06),
}


def key_factor_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    split: Split = Split(),
    trees: BoostedTrees = BoostedTrees(),
    model_path: str | None = None,
) -> DataFrame:
    """Write a `report` ranking rating, leave, their changes, site and department by importance."""
    report = _compute_importances(spark, data_dir, model_path, split, CORE, trees)
    return publish_table(report, output, "report").orderBy("factor_rank")


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    split: Split = Split(),
    trees: BoostedTrees = BoostedTrees(),
    model_path: str | None = None,
) -> DataFrame:
    """Rank every feature of the full model by importance, including pay, hours, tenure and job."""
    return _compute_importances(spark, data_dir, model_path, split, EXTENDED, trees)


def permutation_importance(
    spark: SparkSession,
    data_dir: str,
    split: Split = Split(),
    trees: BoostedTrees = BoostedTrees(),
    model_path: str | None = None,
) -> DataFrame:
    """Measure the drop in test F-beta and ranking quality when each feature is permuted."""
    if model_path:
        model = RiskModel.load(spark, model_path, judged_after=split.valid_end)
        df = read_test_rows(spark, data_dir, split, model.features)
    else:
        df = read_training_rows(spark, data_dir, split.test_end)
        model = fit_with_cutoff(df, split, CORE, trees)
    return explain.permutation_importance(model, df.filter(split.test), trees.seed)


def partial_dependence(
    spark: SparkSession,
    data_dir: str,
    split: Split = Split(),
    trees: BoostedTrees = BoostedTrees(),
    model_path: str | None = None,
) -> DataFrame:
    """Compute the partial dependence of current employees' risk on rating and leave changes."""
    model = _load_or_fit(spark, data_dir, model_path, split, trees)
    staff = read_current_features(spark, data_dir, features=model.features)
    return explain.partial_dependence(model, staff, _DEPENDENCE_GRIDS)


def employee_risk_reasons(
    spark: SparkSession,
    data_dir: str,
    split: Split = Split(),
    trees: BoostedTrees = BoostedTrees(),
    model_path: str | None = None,
) -> DataFrame:
    """Rank the features driving each current employee's risk, to help tailor retention actions."""
    model = _load_or_fit(spark, data_dir, model_path, split, trees)
    staff = read_current_features(spark, data_dir, features=model.features)
    return explain.risk_reasons(model, staff)


def employee_risk_contributions(
    spark: SparkSession,
    data_dir: str,
    split: Split = Split(),
    trees: BoostedTrees = BoostedTrees(),
    model_path: str | None = None,
) -> DataFrame:
    """Decompose each current employee's risk into additive feature contributions.

    `base_log_odds` plus an employee's contributions equals the log odds of their `score`.
    Interaction effects are split among the features involved, which replacing one feature at a
    time cannot capture.
    """
    model = _load_or_fit(spark, data_dir, model_path, split, trees, CORE + JOB)
    staff = read_current_features(spark, data_dir, features=model.features)
    return contributions.employee_contributions(model, staff)


def department_risk_factors(
    spark: SparkSession,
    data_dir: str,
    split: Split = Split(),
    trees: BoostedTrees = BoostedTrees(),
    model_path: str | None = None,
) -> DataFrame:
    """Rank the features driving risk in each department, to inform its retention plan.

    `contribution` is the mean over the department's current employees, in log odds.
    """
    model = _load_or_fit(spark, data_dir, model_path, split, trees, CORE + JOB)
    staff = read_current_features(
        spark, data_dir, "department", features=model.features
    )
    return contributions.group_contributions(model, staff, ["department"])


def retention_scenarios(
    spark: SparkSession,
    data_dir: str,
    split: Split = Split(),
    trees: BoostedTrees = BoostedTrees(),
    model_path: str | None = None,
    raise_percent: float = 5.0,
    overtime_cap: float = 200.0,
    commute_cut_percent: float = 40.0,
) -> DataFrame:
    """Estimate the resignations prevented by a raise, an overtime cap or a shorter commute.

    Returns one row per department and policy, with scores calibrated on the validation years.
    The estimates are not causal, so they only suggest which policy to try first.
    """
    model = _load_or_fit(
        spark, data_dir, model_path, split, trees, CORE + JOB, split.train_end
    )
    year_range = {"first_year": split.train_end + 1, "last_year": split.valid_end}
    validation_df = read_features(
        spark, data_dir, LABEL, features=model.features, **year_range
    )
    calibration = materialize(fit_isotonic(model.score(validation_df)))
    scenarios = {
        "pay_raise": ("monthly_pay", col("monthly_pay") * (1 + raise_percent / 100)),
        "overtime_cap": ("overtime_hours", least("overtime_hours", lit(overtime_cap))),
        "shorter_commute": (
            "commute_km",
            col("commute_km") * (1 - commute_cut_percent / 100),
        ),
    }
    staff = read_current_features(
        spark, data_dir, "department", features=model.features
    )
    return explain.scenario_outcomes(
        model, staff, calibration, scenarios, ["department"]
    )


def _load_or_fit(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None,
    split: Split,
    trees: BoostedTrees,
    features: FeatureSet = CORE,
    eval_after_year: int | None = None,
) -> RiskModel:
    if model_path:
        return RiskModel.load(spark, model_path, eval_after_year)
    train_df = read_training_rows(spark, data_dir, split.train_end, features)
    return RiskModel.fit(train_df, features, trees)


def _compute_importances(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None,
    split: Split,
    features: FeatureSet,
    trees: BoostedTrees,
) -> DataFrame:
    if model_path:
        return explain.feature_importance(spark, RiskModel.load(spark, model_path))
    train_df = read_training_rows(spark, data_dir, split.train_end, features)
    try:
        return explain.feature_importance(
            spark, RiskModel.fit(train_df, features, trees)
        )
    except SingleClassError:
        # With a single class no split reduces impurity, so every importance is zero.
        return explain.rank_feature_importances(
            spark, dict.fromkeys(features.names, 0.0), train_df.count()
        )
