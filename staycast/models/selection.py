"""Model selection on held-out data. Independent fits within a call run concurrently."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from staycast.functions.hashing import fold_of
from staycast.functions.scoring import is_labelled, label_counts
from staycast.models.explain import losses_by_tree
from staycast.models.features import (
    CORE,
    ENCODING_FOLD,
    FeatureSet,
    SingleClassError,
    build_training_set,
)
from staycast.models.learners import (
    BoostedTrees,
    Learner,
    train_classifier,
    with_scores,
)
from staycast.models.risk_model import RiskModel
from staycast.operators.metrics import ranking_quality
from staycast.operators.preparation import balanced_weight
from staycast.operators.relational import union_all
from staycast.session import map_concurrently
from staycast.settings import BETA, FOLDS, LABEL, Split
from staycast.sources.scratch import materialize


class Trial(NamedTuple):
    """A model with a tuned cutoff, and its validation metrics at that cutoff."""

    model: RiskModel
    results: dict[str, float]


def tune_classifier(
    train_df: DataFrame,
    validation_df: DataFrame,
    grid: Sequence[Learner],
    beta: float = BETA,
    features: FeatureSet = CORE,
) -> list[Trial]:
    """Run a grid search, fitting each learner on a shared training set and validating it.

    Boosted learners that differ only in `n_trees` share one fit, since a smaller ensemble is a
    prefix of a larger one.
    """
    spark = train_df.sparkSession
    train_set = build_training_set(train_df, features)
    learners_to_fit = list(
        dict.fromkeys(_largest_matching_ensemble(learner, grid) for learner in grid)
    )
    models = map_concurrently(
        spark, partial(RiskModel.fit_prepared, train_set), learners_to_fit
    )

    def run_trial(learner: Learner) -> Trial:
        model = models[learners_to_fit.index(_largest_matching_ensemble(learner, grid))]
        if model.learner != learner:
            model = model.with_first_trees(learner.n_trees)
        return Trial(*model.tuned_on(model.score(validation_df), beta))

    return map_concurrently(spark, run_trial, grid)


def fit_with_early_stopping(
    train_df: DataFrame,
    validation_df: DataFrame,
    learner: BoostedTrees,
    features: FeatureSet = CORE,
) -> tuple[RiskModel, list[dict]]:
    """Fit up to `learner.n_trees` while each reduces the class-balanced validation loss by 0.1%.

    Returns the model with the lowest validation loss, and the training and validation losses after
    each boosting iteration.
    """
    n, leavers = validation_df.agg(*label_counts()).first()
    if not 0 < leavers < n:
        raise SingleClassError(
            f"cannot stop on {leavers} leavers and {n - leavers} stayers"
        )
    train_set = build_training_set(train_df, features)
    weighted_df = validation_df.filter(is_labelled()).withColumn(
        "weight", balanced_weight(LABEL, n, leavers)
    )
    holdout_df = materialize(train_set.preprocessor.transform(weighted_df))
    early_stopped = train_classifier(
        train_set.rows, features.names, LABEL, "weight", learner, holdout_df
    )

    # MLlib discards the tree that triggered early stopping, though it may have reduced the loss.
    refit_learner = replace(
        learner, n_trees=min(early_stopped.stages[-1].getNumTrees + 1, learner.n_trees)
    )
    model = RiskModel.fit_prepared(train_set, refit_learner)
    train_losses, val_losses = (
        losses_by_tree(model, df) for df in (train_set.rows, holdout_df)
    )
    row_counts = {"fit_rows": model.train_rows, "stop_rows": n}
    loss_curve = [
        {
            "n_trees": n_trees,
            **row_counts,
            "fit_loss": train_loss,
            "stop_loss": val_loss,
        }
        for n_trees, (train_loss, val_loss) in enumerate(
            zip(train_losses, val_losses), 1
        )
    ]
    return model.with_first_trees(val_losses.index(min(val_losses)) + 1), loss_curve


def compare_feature_sets(
    df: DataFrame,
    variants: Mapping[str, FeatureSet],
    split: Split = Split(),
    learner: Learner = BoostedTrees(),
) -> list[dict]:
    """Fit one model per `variant` on a shared training set and return their test metrics.

    The validation and test years are preprocessed once and scored by all models in a single pass.
    """
    spark = df.sparkSession
    inputs = [features.names for features in variants.values()]
    all_features = sum(variants.values(), FeatureSet())
    train_set = build_training_set(
        df.filter(split.train), all_features, fits=len(variants)
    )
    fitted = map_concurrently(
        spark, partial(RiskModel.fit_prepared, train_set, learner), inputs
    )
    models = {f"_score_{index}": model for index, model in enumerate(fitted)}

    holdout_df = train_set.preprocessor.transform(df.filter(split.valid | split.test))
    classifiers = {score_col: model.classifier for score_col, model in models.items()}
    scored_df = with_scores(classifiers, holdout_df, train_set.preprocessor.encoder.n)
    materialized_df = materialize(scored_df.select("yr", LABEL, *models))

    def evaluate_variant(score_col: str) -> dict:
        scores = materialized_df.select("yr", LABEL, col(score_col).alias("score"))
        model, _ = models[score_col].tuned_on(scores.filter(split.valid))
        test_df = scores.filter(split.test)
        return {
            "roc_auc": ranking_quality(test_df).first().roc_auc,
            **model.test_scores(test_df),
        }

    results = map_concurrently(spark, evaluate_variant, models)
    return [
        {"variant": variant, **result} for variant, result in zip(variants, results)
    ]


def cross_validate(
    df: DataFrame,
    features: FeatureSet = CORE,
    learner: Learner = BoostedTrees(),
    folds: int = FOLDS,
) -> DataFrame:
    """Add `fold` and an out-of-fold `score`, refitting the preprocessor and classifier per fold."""
    # Materialize the folds: hashing a key costs more than reading its row, and each fit rescans.
    folds_df = materialize(
        df.withColumns({"fold": fold_of(folds=folds), ENCODING_FOLD: fold_of()})
    )

    def score_fold(fold: int) -> DataFrame:
        is_holdout = col("fold") == fold
        model = RiskModel.fit(folds_df.filter(~is_holdout), features, learner)
        return model.score(folds_df.filter(is_holdout).drop(ENCODING_FOLD))

    return union_all(map_concurrently(df.sparkSession, score_fold, range(folds)))


def _largest_matching_ensemble(learner: Learner, grid: Sequence[Learner]) -> Learner:
    if not isinstance(learner, BoostedTrees):
        return learner
    boosted = (other for other in grid if isinstance(other, BoostedTrees))
    matching = (
        other for other in boosted if replace(other, n_trees=learner.n_trees) == learner
    )
    return max(matching, key=lambda other: other.n_trees)
