"""Test that experiments on large panels avoid expensive recomputation and match MLlib results."""

import math
from unittest import mock

import pytest
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql.functions import floor, monotonically_increasing_id

from staycast.functions.hashing import fold_of
from staycast.models import selection
from staycast.models.features import FeatureSet, build_training_set
from staycast.models.learners import BoostedTrees
from staycast.models.risk_model import RiskModel
from staycast.operators.metrics import ranking_quality
from staycast.operators.relational import has_same_rows, stack_numbers
from staycast.settings import Split
from staycast.sources.scratch import materialize
from tests.test_boosting import MIN_PACKED_ROWS_TARGET, staff

FEATURES = FeatureSet(("smooth", "idle"), ("graded",))
VARIANTS = {
    "encoded": FeatureSet(categorical=("graded",)),
    "reordered": FeatureSet(("idle", "smooth")),
    "full": FEATURES,
}


@pytest.fixture(scope="module")
def panel(spark):
    row_id = monotonically_increasing_id()
    key_cols = {"employee_id": floor(row_id / 4), "yr": 2021 + row_id % 4}
    return materialize(staff(spark, 8_000).withColumns(key_cols))


def test_cross_validation_does_not_rehash_keys_per_fold(panel):
    gbt = BoostedTrees(n_trees=1)
    with mock.patch("staycast.models.features.fold_of", wraps=fold_of) as fold_of_spy:
        scores_df = selection.cross_validate(panel, FEATURES, gbt, folds=2)
    assert fold_of_spy.call_count == 0
    folds_df = panel.withColumn("fold", fold_of(folds=2))
    model = RiskModel.fit(folds_df.filter("fold = 0"), FEATURES, gbt)
    assert has_same_rows(
        scores_df.filter("fold = 1"), model.score(folds_df.filter("fold = 1"))
    )


def run_packed_and_unpacked(experiment):
    with (
        mock.patch(MIN_PACKED_ROWS_TARGET, 0),
        mock.patch.object(GBTClassifier, "fit") as mock_fit,
    ):
        packed = experiment()
    assert mock_fit.call_count == 0
    with mock.patch(MIN_PACKED_ROWS_TARGET, math.inf):
        return packed, experiment()


def test_tuning_results_match_for_packed_and_unpacked_rows(panel):
    train_df = panel.filter(Split().train)
    valid_df = panel.filter(Split().valid)
    grid = [BoostedTrees(n_trees, depth) for depth in (3, 5) for n_trees in (1, 2)]
    packed, unpacked = run_packed_and_unpacked(
        lambda: selection.tune_classifier(train_df, valid_df, grid, features=FEATURES)
    )
    assert [trial.results for trial in packed] == [trial.results for trial in unpacked]


def test_feature_set_comparison_matches_for_packed_and_unpacked_rows(panel):
    variants = {"numbers": FeatureSet(FEATURES.numeric), "full": FEATURES}
    packed, unpacked = run_packed_and_unpacked(
        lambda: selection.compare_feature_sets(
            panel, variants, learner=BoostedTrees(n_trees=2)
        )
    )
    assert packed == unpacked


def test_feature_set_comparison_runs_binning_packing_and_scoring_once(panel):
    def spy_on(cls, name):
        return mock.patch.object(
            cls, name, autospec=True, side_effect=getattr(cls, name)
        )

    with (
        mock.patch(MIN_PACKED_ROWS_TARGET, 0),
        mock.patch(
            "staycast.models.binning.stack_numbers", wraps=stack_numbers
        ) as bin_spy,
        spy_on(type(panel), "mapInArrow") as pack_spy,
        mock.patch(
            "staycast.models.selection.materialize", wraps=materialize
        ) as score_spy,
        spy_on(GBTClassificationModel, "transform") as transform_spy,
    ):
        selection.compare_feature_sets(panel, VARIANTS, learner=BoostedTrees(n_trees=1))
    assert [
        spy.call_count for spy in (bin_spy, pack_spy, score_spy, transform_spy)
    ] == [1, 1, 1, 0]


def test_feature_set_comparison_matches_independent_fits(panel):
    gbt, split = BoostedTrees(n_trees=3), Split()
    with mock.patch(MIN_PACKED_ROWS_TARGET, 0):
        results = selection.compare_feature_sets(panel, VARIANTS, split, gbt)
    for actual, (variant, features) in zip(results, VARIANTS.items(), strict=True):
        model = RiskModel.fit_prepared(
            build_training_set(panel.filter(split.train), features), gbt
        )
        model = model.with_best_cutoff(panel.filter(split.valid))
        scores_df = model.score(panel.filter(split.test))
        roc_auc = ranking_quality(scores_df).first().roc_auc
        assert actual == {
            "variant": variant,
            "roc_auc": roc_auc,
            **model.test_scores(scores_df),
        }
