"""Test explanation, scorer comparison and reporting jobs with a saved model on edge-case data."""

import math
from unittest import mock

import pandas as pd
import pytest

from staycast.functions.scoring import rescale_around_cutoff
from staycast.jobs import discover_jobs
from staycast.models.features import EXTENDED
from staycast.models.learners import BoostedTrees
from staycast.models.risk_model import RiskModel, TemporalLeakageError, fit_with_cutoff
from staycast.plans.inputs import (
    MODEL_SCORES_SETTING,
    read_features,
    read_training_rows,
)
from staycast.settings import Split
from staycast.sources.schemas import TABLE_SCHEMAS
from tests.support import (
    SCORES_SQL,
    assert_rows_equal,
    f15,
    make_df,
    roc_auc,
    run_sql,
    run_in_parallel,
)

JOBS = discover_jobs()
MODEL_DEPENDENT_JOBS = (
    "key_factor_report",
    "feature_importance",
    "permutation_importance",
    "partial_dependence",
    "employee_risk_reasons",
    "compare_model_with_scorers",
)
REPORT_JOBS = (
    "fairness_by_group",
    "high_risk_employees",
    "unattended_high_risk",
    "expected_leavers",
    "retention_budget_allocation",
)


@pytest.fixture(scope="module")
def model(spark, awkward_dir):
    df = read_training_rows(spark, awkward_dir, features=EXTENDED)
    return fit_with_cutoff(df, features=EXTENDED, learner=BoostedTrees(n_trees=3))


@pytest.fixture(scope="module")
def model_path(model, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("saved") / "model")
    model.save(path)
    return path


@pytest.fixture(scope="module")
def predictions(spark, awkward_dir, model):
    df = read_features(spark, awkward_dir, "resigned", features=EXTENDED).where(
        "yr > 2022"
    )
    return model.predict(df).toArrow().to_pandas()


@pytest.fixture(scope="module")
def result(spark, awkward_dir, model_path):
    def run_job(name):
        return (
            JOBS[name](spark, awkward_dir, model_path=model_path).toArrow().to_pandas()
        )

    with mock.patch.object(
        RiskModel, "fit_prepared", side_effect=AssertionError("fitted anew")
    ):
        futures = run_in_parallel(
            {name: lambda name=name: run_job(name) for name in MODEL_DEPENDENT_JOBS}
        )
    return lambda name: futures[name].result()


@pytest.fixture(scope="module")
def published(spark, awkward_dir, model_path, tmp_path_factory):
    """Publish the model's scores and return a session configured to read them, plus the scores."""
    output = str(tmp_path_factory.mktemp("published"))
    scores = JOBS["publish_model_scores"](
        spark, awkward_dir, output, model_path=model_path
    )
    session = spark.newSession()
    session.conf.set(MODEL_SCORES_SETTING, output)
    return session, scores.toArrow()


@pytest.mark.parametrize("job", ["key_factor_report", "feature_importance"])
def test_feature_importances_match_saved_model(result, model, job):
    expected = dict(
        zip(model.inputs, model.classifier.stages[-1].featureImportances.toArray())
    )
    assert dict(zip(result(job).feature, result(job).importance)) == pytest.approx(
        expected
    )


def test_explanations_use_saved_model_scores_as_baseline(result, predictions):
    staff = predictions.query("yr == 2025")
    test = predictions.query("yr == 2024")
    test = test[test.resigned.isin([0, 1])]
    reasons = result("employee_risk_reasons")
    assert len(reasons) == len(staff) * len(EXTENDED.names)
    assert set(zip(reasons.employee_id, reasons.score)) == set(
        zip(staff.employee_id, staff.score)
    )
    assert set(result("partial_dependence").n) == {len(staff)}
    importances = result("permutation_importance")
    assert list(importances.feature) == list(EXTENDED.names)
    assert importances.base_auc[0] == pytest.approx(roc_auc(test.resigned, test.score))
    assert importances.base_fbeta[0] == pytest.approx(
        f15(test.resigned, test.prediction)
    )


def test_model_and_each_scorer_are_evaluated_on_same_employees(
    result, predictions, awkward_dir
):
    external = run_sql(SCORES_SQL, awkward_dir).to_pandas()[
        ["scorer", "employee_id", "yr", "score"]
    ]
    labelled = predictions[predictions.resigned.isin([0, 1])].rename(
        columns={"score": "model"}
    )
    expected = []
    for scorer, df in labelled.merge(
        external.rename(columns={"score": "outside"})
    ).groupby("scorer"):
        valid, test = df[df.yr == 2023], df[df.yr == 2024]
        for score_col in ("model", "outside"):
            buckets = (valid[score_col] * 1000).map(math.floor)
            _, cutoff = max(
                (f15(valid.resigned, buckets >= c), c) for c in set(buckets)
            )
            auc = roc_auc(test.resigned, test[score_col])
            fbeta = f15(test.resigned, test[score_col] * 1000 >= cutoff)
            expected.append((scorer, score_col, len(test), auc, cutoff, fbeta))
    actual = result("compare_model_with_scorers")
    actual = actual[["scorer", "side", "n", "roc_auc", "cutoff", "fbeta"]]
    assert len(expected) > 2
    assert_rows_equal(actual.itertuples(index=False), expected)


@pytest.mark.parametrize(
    ("job", "option", "test_year"),
    [
        ("publish_model_scores", "model_path", 2023),
        ("compare_model_with_scorers", "model_path", 2023),
        ("permutation_importance", "model_path", 2022),
        ("retrain_and_promote", "champion_path", 2022),
    ],
)
def test_evaluating_on_training_year_raises_leakage_error(
    spark, awkward_dir, model_path, job, option, test_year
):
    with pytest.raises(TemporalLeakageError, match="trained through 2022"):
        JOBS[job](
            spark,
            awkward_dir,
            split=Split.testing_on(test_year),
            **{option: model_path}
        )


def test_published_scores_preserve_model_ranking_and_predictions(
    published, predictions
):
    _, scores = published
    df = predictions.merge(
        scores.to_pandas(), on=["employee_id", "yr"], suffixes=("_raw", "")
    )
    assert len(df) == len(predictions) == len(scores)
    assert ((df.score >= 0.5) == df.prediction).all()
    assert df.sort_values("score_raw").score.is_monotonic_increasing
    tied_raw_scores = df.groupby("score").score_raw
    assert (tied_raw_scores.max() - tied_raw_scores.min() < 1e-15).all()
    assert (df.scored_at == pd.to_datetime(df.yr + 1, format="%Y")).all()


def test_reports_run_on_published_scores_without_external_scores(published, tmp_path):
    session, scores = published
    assert set(scores.column_names) < set(TABLE_SCHEMAS["outside_scores"].names)
    report = JOBS["high_risk_employees"](session, str(tmp_path))
    assert {row.scorer for row in report.collect()} == {"model"}


@pytest.mark.parametrize("cutoff", [0, 1, 290, 570, 999, 1000])
def test_rescaling_preserves_exact_decision_boundary(spark, cutoff):
    boundary = cutoff / 1000
    values = sorted(
        {
            0.0,
            0.3,
            1.0,
            boundary,
            math.nextafter(boundary, 0),
            math.nextafter(boundary, 1),
        }
    )
    df = make_df(spark, "score double", [(value,) for value in values]).orderBy("score")
    rescaled = [
        value
        for (value,) in df.select(rescale_around_cutoff("score", cutoff)).collect()
    ]
    assert [value >= 0.5 for value in rescaled] == [
        math.floor(v * 1000) >= cutoff for v in values
    ]
    assert rescaled == sorted(rescaled) and 0 <= rescaled[0] and rescaled[-1] <= 1
