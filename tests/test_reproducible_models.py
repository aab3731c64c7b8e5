"""Test that training is reproducible across Spark setups and accurate on the larger sample."""

import os
from pathlib import Path
from unittest import mock

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql.functions import col, greatest, lit

from staycast.functions.hashing import fold_of, noise_label
from staycast.models.binning import fit_quantile_bins
from staycast.models.features import CORE, SingleClassError, build_training_set
from staycast.models.learners import BoostedTrees, train_classifier, with_score
from staycast.models.risk_model import RiskModel, fit_with_cutoff
from staycast.models.selection import fit_with_early_stopping, tune_classifier
from staycast.operators.relational import has_same_rows
from staycast.plans.inputs import read_training_rows
from staycast.plans.modelling import training as jobs
from staycast.settings import Split
from tests.support import roc_auc

SMALL_BOOSTED_TREES = BoostedTrees(n_trees=4)


@pytest.fixture(scope="module")
def large_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="module")
def rows(spark, sample_dir):
    return read_training_rows(spark, sample_dir)


def test_predictions_are_independent_of_parallelism(spark, large_dir):
    results = []
    for parallelism in (2, 8):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", parallelism)
        with mock.patch.object(SparkContext, "defaultParallelism", parallelism):
            labelled = read_training_rows(session, large_dir)
            model = fit_with_cutoff(labelled, learner=SMALL_BOOSTED_TREES)
        predictions = model.predict(labelled).select(
            "employee_id", "yr", *jobs.PREDICTION_COLUMNS
        )
        results.append(predictions.orderBy("employee_id", "yr").toArrow())
    assert model.train_rows > 50_000
    assert results[0] == results[1]


def test_tree_splits_are_independent_of_training_data_partitioning(spark, large_dir):
    prepared = build_training_set(read_training_rows(spark, large_dir, 2022)).rows
    scores = []
    for df in (prepared.repartition(2, "yr"), prepared.repartition(7)):
        classifier = train_classifier(
            df, CORE.names, weight="weight", learner=SMALL_BOOSTED_TREES
        )
        scores.append(with_score(classifier, prepared).toArrow()["score"].to_numpy())
    np.testing.assert_allclose(*scores, atol=1e-9)


@pytest.mark.parametrize(
    ("job", "floor"),
    [(jobs.predict_resignations_end_to_end, 0.77), (jobs.train_attrition_model, 0.78)],
)
def test_auc_meets_minimum_on_large_sample(spark, large_dir, job, floor):
    test = job(spark, large_dir).where(Split().test).toArrow().to_pandas()
    assert roc_auc(test.resigned, test.score) >= floor


def test_quantile_bins_keep_ties_together(spark):
    df = spark.range(1000).select(
        (col("id") - 500.0).alias("even"),
        greatest(col("id") - 749, lit(0)).alias("tied"),
        (col("id") == 0).cast("int").alias("rare"),
    )
    inner_edges = [
        edges[2:-1] for edges in fit_quantile_bins(df, df.columns, 4).getSplitsArray()
    ]
    assert inner_edges == [[-250, 0, 250], [1], []]


def test_tuning_fits_each_depth_once_and_scores_each_candidate_once(rows):
    train = rows.where(Split().train)
    valid = rows.where(Split().valid)
    grid = [BoostedTrees(n_trees=2), SMALL_BOOSTED_TREES]
    with (
        mock.patch.object(
            RiskModel, "fit_prepared", wraps=RiskModel.fit_prepared
        ) as fit_spy,
        mock.patch.object(
            RiskModel, "score", autospec=True, side_effect=RiskModel.score
        ) as score_spy,
    ):
        truncated_trial, _ = tune_classifier(train, valid, grid)
    assert (fit_spy.call_count, score_spy.call_count) == (1, 2)
    reference_model = fit_with_cutoff(rows, learner=grid[0])
    assert has_same_rows(
        truncated_trial.model.predict(valid), reference_model.predict(valid)
    )
    assert truncated_trial.results == reference_model.test(valid, "valid")


def test_early_stopping_triggers_quickly_on_noise_labels(rows):
    noise = rows.withColumn("resigned", noise_label("employee_id", "yr"))
    is_holdout = fold_of() == 0
    _, curve = fit_with_early_stopping(
        noise.where(~is_holdout), noise.where(is_holdout), BoostedTrees(n_trees=200)
    )
    assert len(curve) <= 5
    with pytest.raises(SingleClassError, match="cannot stop"):
        fit_with_early_stopping(rows, rows.where("resigned = 0"), SMALL_BOOSTED_TREES)
