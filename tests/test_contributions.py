"""Test SHAP contributions and what-if scenarios against brute-force results on edge-case data."""

import itertools
import math

import numpy as np
import pytest

from staycast.models.contributions import read_leaves
from staycast.models.features import EXTENDED, build_training_set
from staycast.models.learners import BoostedTrees, Logistic, with_score
from staycast.models.risk_model import RiskModel, TemporalLeakageError
from staycast.operators.calibration import fit_isotonic
from staycast.plans.inputs import read_current_features, read_training_rows
from staycast.plans.modelling.explanations import (
    department_risk_factors,
    employee_risk_contributions,
    retention_scenarios,
)
from staycast.settings import Split
from staycast.sources.tables import MissingColumnsError
from tests.support import assert_rows_equal, make_row_scorer

INPUTS = [
    "monthly_pay",
    "overtime_hours",
    "commute_km",
    "perf_change_1",
    "department_te",
]


@pytest.fixture(scope="module")
def known(spark, awkward_dir):
    return read_training_rows(spark, awkward_dir, features=EXTENDED)


@pytest.fixture(scope="module")
def training(known):
    return build_training_set(known.where(Split().train), EXTENDED)


@pytest.fixture(scope="module")
def model(training):
    return RiskModel.fit_prepared(
        training, BoostedTrees(n_trees=4, max_depth=4), INPUTS
    )


@pytest.fixture(scope="module")
def model_path(model, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("saved") / "model")
    model.save(path)
    return path


@pytest.fixture(scope="module")
def staff(spark, awkward_dir, model):
    features_df = read_current_features(spark, awkward_dir, features=EXTENDED)
    return model.preprocessor.transform(features_df).collect()


@pytest.fixture(scope="module")
def contributions(spark, awkward_dir, model_path):
    contributions_df = employee_risk_contributions(
        spark, awkward_dir, model_path=model_path
    )
    return contributions_df.toArrow().to_pandas()


def log_odds(score):
    return np.log(score / (1 - score))


def test_contributions_and_base_value_sum_to_log_odds(contributions, staff):
    by_employee = contributions.groupby("employee_id")
    total = by_employee.contribution.sum() + by_employee.base_log_odds.first()
    assert len(total) == len(staff) and total.nunique() > 3
    np.testing.assert_allclose(total, log_odds(by_employee.score.first()), atol=1e-9)
    ranked = contributions.sort_values(["employee_id", "factor_rank"]).groupby(
        "employee_id"
    )
    assert ranked.contribution.is_monotonic_decreasing.all()


def test_base_value_equals_mean_training_log_odds(contributions, model, training):
    scores = with_score(model.classifier, training.rows).toArrow()["score"].to_numpy()
    assert contributions.base_log_odds[0] == pytest.approx(log_odds(scores).mean())


def test_contributions_match_brute_force_shapley_values(
    spark, contributions, model, staff
):
    leaves = read_leaves(spark, model)
    feature_indices = range(len(INPUTS))
    perms = list(itertools.permutations(feature_indices))
    coalitions = {
        frozenset(perm[:size]) for perm in perms for size in range(len(INPUTS) + 1)
    }

    def expected_log_odds(row, coalition):
        return sum(
            leaf.log_odds
            * math.prod(
                (
                    (lower < row[INPUTS[idx]] <= upper)
                    if idx in coalition
                    else cover_fraction
                )
                for idx, (lower, upper, cover_fraction) in leaf.path.items()
            )
            for leaf in leaves
        )

    expected = []
    for row in staff:
        payoffs = {
            coalition: expected_log_odds(row, coalition) for coalition in coalitions
        }
        for idx, feature in enumerate(INPUTS):
            prefixes = [frozenset(perm[: perm.index(idx)]) for perm in perms]
            shap_value = np.mean(
                [payoffs[prefix | {idx}] - payoffs[prefix] for prefix in prefixes]
            )
            expected.append((row.employee_id, feature, row[feature], float(shap_value)))
    actual = contributions[["employee_id", "feature", "value", "contribution"]]
    assert_rows_equal(actual.itertuples(index=False), expected)


def test_department_risk_factors_equal_mean_employee_contributions(
    spark, awkward_dir, model_path, contributions, staff
):
    expected = []
    for department in {row.department for row in staff}:
        employee_ids = [
            row.employee_id for row in staff if row.department == department
        ]
        by_feature = contributions[
            contributions.employee_id.isin(employee_ids)
        ].groupby("feature")
        means = by_feature.contribution.mean()
        expected += [
            (department, len(employee_ids), name, mean) for name, mean in means.items()
        ]
    actual_df = department_risk_factors(spark, awkward_dir, model_path=model_path)
    assert_rows_equal(actual_df.drop("factor_rank"), expected)


def test_contributions_require_boosted_trees(spark, training):
    with pytest.raises(ValueError, match="logistic"):
        read_leaves(spark, RiskModel.fit_prepared(training, Logistic()))


def test_scenarios_match_per_employee_rescoring(
    spark, awkward_dir, model, model_path, known, staff
):
    calibration_curve = dict(
        fit_isotonic(model.score(known.where(Split().valid))).collect()
    )
    score_row = make_row_scorer(model)
    raw_rows = read_current_features(spark, awkward_dir, features=EXTENDED).collect()
    raw_rows_by_id = {row.employee_id: row for row in raw_rows}

    def predict(row, **overrides):
        return calibration_curve[math.floor(score_row(row.asDict() | overrides) * 1000)]

    def apply_policy(row, name, adjust):
        is_observed = raw_rows_by_id[row.employee_id][name] == row[name]
        return adjust(row[name]) if is_observed else row[name]

    policies = {
        "pay_raise": ("monthly_pay", lambda pay: 2 * pay),
        "overtime_cap": ("overtime_hours", lambda hours: min(hours, 10)),
        "shorter_commute": ("commute_km", lambda distance: distance / 2),
    }
    expected = []
    for department in {row.department for row in staff}:
        members = [row for row in staff if row.department == department]
        before = sum(map(predict, members))
        for scenario, (name, adjust) in policies.items():
            n_affected = sum(
                apply_policy(row, name, adjust) != row[name] for row in members
            )
            after = sum(
                predict(row, **{name: apply_policy(row, name, adjust)})
                for row in members
            )
            expected.append(
                (department, len(members), scenario, n_affected, after, before - after)
            )
    assert any(row.commute_km is None for row in raw_rows)
    assert any(exits_avoided for *_, exits_avoided in expected)

    settings = {"raise_percent": 100, "overtime_cap": 10, "commute_cut_percent": 50}
    actual_df = retention_scenarios(
        spark, awkward_dir, model_path=model_path, **settings
    )
    assert_rows_equal(actual_df, expected)


def test_scenarios_raise_on_temporal_leakage_or_missing_features(
    spark, awkward_dir, training, model_path, tmp_path
):
    with pytest.raises(TemporalLeakageError):
        retention_scenarios(
            spark, awkward_dir, Split.testing_on(2023), model_path=model_path
        )
    RiskModel.fit_prepared(training, BoostedTrees(n_trees=1), INPUTS[1:]).save(
        f"{tmp_path}/model"
    )
    with pytest.raises(MissingColumnsError, match="monthly_pay"):
        retention_scenarios(spark, awkward_dir, model_path=f"{tmp_path}/model")
