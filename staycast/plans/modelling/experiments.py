"""Model selection and validation experiments.

Each job reads and prepares the panel once, and fits its models concurrently.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from staycast.functions.hashing import fold_of, noise_label
from staycast.functions.scoring import is_flagged, is_labelled
from staycast.models import explain, selection
from staycast.models.features import (
    CHANGES,
    CORE,
    ENCODINGS,
    LEVELS,
    FeatureSet,
    build_training_set,
)
from staycast.models.learners import LEARNERS, BoostedTrees, Learner
from staycast.models.risk_model import RiskModel, fit_with_cutoff
from staycast.operators import history, peers
from staycast.operators.metrics import evaluate
from staycast.operators.relational import create_small_df, union_all
from staycast.plans.inputs import read_features, read_timelines, read_training_rows
from staycast.plans.modelling.training import PREDICTION_COLUMNS
from staycast.session import map_concurrently
from staycast.settings import BETA, LABEL, PANEL_KEY, PANEL_VALUES, Split
from staycast.sources.scratch import materialize
from staycast.sources.versions import new_version

_CUTOFF_METRICS_SCHEMA = "cutoff int, tp bigint, fp bigint, fn bigint, fbeta double"
_TEST_METRICS_SCHEMA = (
    f"test_rows bigint, test_leavers bigint, {_CUTOFF_METRICS_SCHEMA}"
)
_VARIANT_METRICS_SCHEMA = f"variant string, {_TEST_METRICS_SCHEMA}, roc_auc double"

_VARIANTS = {
    "levels": LEVELS,
    "encodings": LEVELS + ENCODINGS,
    "changes": LEVELS + CHANGES,
    "full": CORE,
}
_CANDIDATE_FEATURES = {
    "core": (),
    "trend": ("perf_mean", "perf_slope"),
    "career": history.CAREER_FEATURES,
    "peers": ("perf_percentile", "pay_ratio"),
    "team": ("team_turnover", "manager_resigned"),
}


def train_classifier(
    spark: SparkSession,
    data_dir: str,
    split: Split = Split(),
    trees: BoostedTrees = BoostedTrees(),
) -> DataFrame:
    """Fit the boosted trees and return the loss after each iteration, to show where it plateaus."""
    df = read_training_rows(spark, data_dir, split.valid_end)
    training_set = build_training_set(df.filter(split.train))
    model = RiskModel.fit_prepared(training_set, trees)
    return explain.learning_curve(model, training_set.rows, df.filter(split.valid))


def choose_tree_count(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    split: Split = Split(),
    trees: BoostedTrees = BoostedTrees(n_trees=200),
    beta: float = BETA,
) -> DataFrame:
    """Select the tree count by early stopping on a 20% holdout of the training years' employees.

    Returns the losses after each tree. The best model's cutoff is tuned on the validation years,
    and it is saved as `model` with its test `metrics`.
    """
    df = read_training_rows(spark, data_dir, split.test_end)
    train_df = df.filter(split.train)
    is_holdout = fold_of() == 0
    model, curve = selection.fit_with_early_stopping(
        train_df.filter(~is_holdout), train_df.filter(is_holdout), trees
    )
    model = model.with_best_cutoff(df.filter(split.valid), beta)
    with new_version(spark, output) as version:
        model.save(version.path("model"))
        version.write("metrics", model.measure(model.predict(df.filter(split.test))))
    schema = "n_trees int, fit_rows bigint, stop_rows bigint, fit_loss double, stop_loss double"
    is_chosen = col("n_trees") == model.learner.n_trees
    return create_small_df(spark, curve, schema).withColumn("is_chosen", is_chosen)


def tune_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    split: Split = Split(),
    depths: tuple[int, ...] = (3, 5),
    tree_counts: tuple[int, ...] = (20, 40),
    learning_rate: float = 0.2,
    beta: float = BETA,
) -> DataFrame:
    """Grid search tree hyperparameters by validation F-beta, using each trial's best cutoff.

    Ties go to the simpler model. The best model is saved as `model`. Test years are not read.
    """
    df = read_training_rows(spark, data_dir, split.valid_end)
    grid = [
        BoostedTrees(max_depth=depth, n_trees=n_trees, learning_rate=learning_rate)
        for depth, n_trees in itertools.product(sorted(depths), sorted(tree_counts))
    ]
    trials = selection.tune_classifier(
        df.filter(split.train), df.filter(split.valid), grid, beta
    )
    best = max(trials, key=lambda trial: trial.results["fbeta"]).model
    with new_version(spark, output) as version:
        best.save(version.path("model"))
    return create_small_df(
        spark,
        [
            {**vars(model.learner), **results, "is_best": model is best}
            for model, results in trials
        ],
        f"max_depth int, n_trees int, valid_rows bigint, valid_leavers bigint, {_CUTOFF_METRICS_SCHEMA},"
        " is_best boolean",
    )


def cross_validated_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trees: BoostedTrees = BoostedTrees(),
) -> DataFrame:
    """Compute out-of-fold scores for every labelled row, with folds grouped by employee.

    The model, encodings and imputation values are all fitted without the scored employee. Writes
    the `scores` and per-fold `metrics` at the default threshold.
    """
    scores = selection.cross_validate(read_training_rows(spark, data_dir), CORE, trees)
    with new_version(spark, output) as version:
        stored = version.write(
            "scores", scores.select(*PANEL_KEY, "fold", LABEL, "score")
        )
        version.write("metrics", evaluate(stored, prediction=is_flagged(), by=["fold"]))
    return stored


def rolling_year_backtest(
    spark: SparkSession,
    data_dir: str,
    test_years: tuple[int, ...] = (2022, 2023, 2024),
    trees: BoostedTrees = BoostedTrees(),
    beta: float = BETA,
) -> DataFrame:
    """Backtest yearly retraining, fitting only on earlier years, to check that F-beta is stable."""
    df = read_training_rows(spark, data_dir, max(test_years))

    def backtest_year(year: int) -> dict:
        split = Split.testing_on(year)
        model = fit_with_cutoff(df, split, CORE, trees, beta)
        return {"test_yr": year, **model.test(df.filter(split.test))}

    schema = f"test_yr bigint, train_rows bigint, {_TEST_METRICS_SCHEMA}, flag_all_fbeta double"
    return create_small_df(
        spark, map_concurrently(spark, backtest_year, test_years), schema
    )


def feature_ablation(
    spark: SparkSession,
    data_dir: str,
    split: Split = Split(),
    trees: BoostedTrees = BoostedTrees(),
) -> DataFrame:
    """Measure the gain from encodings and change features over current rating and leave rate."""
    df = read_training_rows(spark, data_dir, split.test_end)
    results = selection.compare_feature_sets(df, _VARIANTS, split, trees)
    return create_small_df(spark, results, _VARIANT_METRICS_SCHEMA)


def candidate_feature_trial(
    spark: SparkSession,
    data_dir: str,
    split: Split = Split(),
    trees: BoostedTrees = BoostedTrees(),
) -> DataFrame:
    """Evaluate whether trend, career, peer or team features each improve the core model."""
    columns = [*PANEL_VALUES, "job_grade", "manager_id", "monthly_pay"]
    panel = read_timelines(spark, data_dir, *columns, years=col("yr") <= split.test_end)
    history_df = history.with_career_features(
        history.performance_trend(history.history_features(panel))
    )
    features_df = peers.with_peer_features(peers.with_team_turnover(history_df))
    candidate_cols = itertools.chain(*_CANDIDATE_FEATURES.values())
    df = features_df.filter(is_labelled()).select(
        *PANEL_KEY, *CORE.columns, *candidate_cols, LABEL
    )
    variants = {
        name: CORE + FeatureSet(numeric)
        for name, numeric in _CANDIDATE_FEATURES.items()
    }
    results = selection.compare_feature_sets(materialize(df), variants, split, trees)
    return create_small_df(spark, results, _VARIANT_METRICS_SCHEMA)


def compare_model_families(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    split: Split = Split(),
) -> DataFrame:
    """Compare boosted trees with logistic regression, a random forest and a small neural network.

    All use the same features and split. Writes their `predictions` and test `metrics`.
    """
    df = read_training_rows(spark, data_dir, split.test_end)
    training_set = build_training_set(df.filter(split.train))

    def fit_and_predict(learner: Learner) -> DataFrame:
        model = RiskModel.fit_prepared(training_set, learner)
        model = model.with_best_cutoff(df.filter(split.valid))
        return model.predict(df.filter(split.after_train)).select(
            lit(learner.name).alias("model_name"),
            *PANEL_KEY,
            LABEL,
            *PREDICTION_COLUMNS,
        )

    predictions = map_concurrently(
        spark, fit_and_predict, [cls() for cls in LEARNERS.values()]
    )
    with new_version(spark, output) as version:
        stored = version.write("predictions", union_all(predictions))
        version.write("metrics", evaluate(stored.filter(split.test), by=["model_name"]))
    return stored


def noise_label_control(
    spark: SparkSession,
    data_dir: str,
    split: Split = Split(),
    trees: BoostedTrees = BoostedTrees(),
) -> DataFrame:
    """Run encoding and training on random labels to check for target leakage.

    Scores for the held-out years must rank their random labels no better than chance.
    """
    df = materialize(
        read_features(spark, data_dir).withColumn(LABEL, noise_label(*PANEL_KEY))
    )
    model = RiskModel.fit(df.filter(split.train), CORE, trees)
    return model.score(df.filter(split.after_train)).select(
        *PANEL_KEY, col(LABEL).alias("noise_label"), "score"
    )
