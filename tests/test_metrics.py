"""Test evaluation metrics against hand-computed values and MLlib's evaluators."""

import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.sql.functions import col, lit

from staycast.operators import calibration, metrics
from staycast.operators.retention import allocate_budget, high_risk_employees
from staycast.plans.inputs import read_labelled_scores
from tests.support import assert_rows_equal, make_df

PREDICTIONS_SCHEMA = "employee_id bigint, score double, resigned int"


@pytest.fixture
def scores(spark):
    rows = [
        (0.9, 1),
        (0.8, 0),
        (0.6, 1),
        (0.4, 0),
        (0.4, 1),
        (0.3, 1),
        (0.2, 0),
        (0.1, 0),
    ]
    return make_df(
        spark,
        PREDICTIONS_SCHEMA,
        [(i, *row) for i, row in enumerate([*rows, (0.0, None)], 1)],
    )


def test_threshold_sweep_evaluates_every_observed_cutoff(scores):
    sweep_df = metrics.threshold_sweep(scores)
    assert_rows_equal(
        sweep_df.select("cutoff", *metrics.CONFUSION_COLUMNS, "fbeta", "is_best"),
        [
            (900, 1, 0, 3, 4, 13 / 40, False),
            (800, 1, 1, 3, 3, 13 / 44, False),
            (600, 2, 1, 2, 3, 13 / 24, False),
            (400, 3, 2, 1, 2, 39 / 56, False),
            (300, 4, 2, 0, 2, 13 / 15, True),
            (200, 4, 3, 0, 1, 13 / 16, False),
            (100, 4, 4, 0, 0, 13 / 17, False),
        ],
    )
    assert metrics.best_threshold(sweep_df).first().cutoff == 300


def test_smaller_beta_selects_higher_cutoff(scores):
    assert (
        metrics.best_threshold(metrics.threshold_sweep(scores, beta=0.1)).first().cutoff
        == 900
    )


def test_all_negative_labels_yield_zero_metrics_and_highest_cutoff(scores):
    negatives_df = scores.filter("resigned = 0")
    assert (
        metrics.best_threshold(metrics.threshold_sweep(negatives_df)).first().cutoff
        == 800
    )
    assert_rows_equal(
        metrics.evaluate(negatives_df, prediction=lit(0)), [(0, 0, 0, 4, 0.0, 0.0, 0.0)]
    )
    assert_rows_equal(metrics.ranking_quality(negatives_df), [(4, 0, None, None)])


def test_metrics_match_mllib(spark, sample_dir):
    df = read_labelled_scores(spark, sample_dir).filter("scorer = 'scorecard'")
    df = df.withColumn("prediction", (col("score") >= 0.5).cast("double"))
    metric_fns = {
        "recall": metrics.recall,
        "precision": metrics.precision,
        "fMeasure": metrics.fbeta,
    }
    for name, metric_fn in metric_fns.items():
        evaluator = MulticlassClassificationEvaluator(
            labelCol="resigned", metricName=f"{name}ByLabel", metricLabel=1.0, beta=1.5
        )
        assert metric_fn(df).first()[0] == pytest.approx(evaluator.evaluate(df))
    auc = BinaryClassificationEvaluator(
        labelCol="resigned", rawPredictionCol="score", numBins=0
    )
    assert metrics.ranking_quality(df).first().roc_auc == pytest.approx(
        auc.evaluate(df)
    )


def test_isotonic_calibration_pools_violators_and_floors_to_observed_score(
    spark, scores
):
    raw_scores = [0.0, 0.299, 0.3, 0.55, 0.899, 0.9, 1.0]
    df = make_df(spark, "score double", [(score,) for score in raw_scores])
    calibrated_df = calibration.apply_calibration(df, calibration.fit_isotonic(scores))
    assert_rows_equal(
        calibrated_df, zip(raw_scores, [0.0, 0.0, 0.6, 0.6, 0.6, 1.0, 1.0])
    )


def test_risk_ranking_breaks_ties_by_lowest_employee_id(scores):
    top_df = high_risk_employees(scores, 4).select("employee_id", "risk_rank")
    assert_rows_equal(top_df, [(1, 1), (2, 2), (3, 3), (4, 4)])


@pytest.mark.parametrize(
    ("pay", "offers"), [([3, 2, 1, 94], [0, 1]), ([3, 3, 1, 93], [0])]
)
def test_allocation_allows_exact_budget_and_stops_at_first_overrun(spark, pay, offers):
    rows = [(i, 0.5, amount) for i, amount in enumerate(pay)]
    candidates_df = make_df(
        spark, "employee_id bigint, score double, monthly_pay bigint", rows
    )
    assert (
        sorted(row.employee_id for row in allocate_budget(candidates_df).collect())
        == offers
    )
