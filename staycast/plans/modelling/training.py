"""Model training, promotion and batch scoring jobs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from staycast.models.features import CORE, EXTENDED
from staycast.models.learners import BoostedTrees
from staycast.models.registry import ModelRegistry
from staycast.models.risk_model import RiskModel, fit_with_cutoff
from staycast.models.selection import cross_validate
from staycast.operators.history import history_features
from staycast.operators.relational import has_same_rows, create_small_df, union_all
from staycast.plans.ingest.loading import clean_branch_lines, clean_extracts
from staycast.plans.inputs import (
    read_current_features,
    read_test_rows,
    read_training_rows,
)
from staycast.session import map_concurrently, run_concurrently
from staycast.settings import BETA, CATEGORIES, LABEL, PANEL_KEY, Split
from staycast.sources.score_files import SITE_FOLDER, partition_by_site
from staycast.sources.scratch import materialize, output_folder
from staycast.sources.versions import Version, current_version, new_version
from staycast.sources.yearly_table import YearlyTable

PREDICTION_COLUMNS = ("score", "cutoff", "prediction")


def predict_resignations_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    split: Split = Split(),
    trees: BoostedTrees = BoostedTrees(),
    beta: float = BETA,
) -> DataFrame:
    """Train on the raw yearly extracts and predict for every year after the training period.

    Cleans the records, derives rating and leave change features, encodes site and department, fits
    boosted trees and tunes the cutoff for F-beta. The `quarantine`, `model`, `predictions`
    (partitioned by year) and test `metrics` outputs are committed together.
    """
    with new_version(spark, output) as version:
        features_df = clean_extracts(
            data_dir, version, _build_core_features, by_employee=True
        )
        model = fit_with_cutoff(features_df, split, CORE, trees, beta)
        predictions, _ = run_concurrently(
            spark,
            lambda: _write_predictions(version, model, features_df, split),
            lambda: model.save(version.path("model")),
        )
    return predictions


def train_attrition_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    split: Split = Split(),
    trees: BoostedTrees = BoostedTrees(),
    beta: float = BETA,
) -> DataFrame:
    """Train on history and employee attributes, tune the cutoff, then evaluate and save the model.

    Writes the `model`, its `predictions` for the validation and test years and the test `metrics`.
    Nothing is committed unless the reloaded model reproduces the trained model's scores.
    """
    features_df = read_training_rows(spark, data_dir, split.test_end, EXTENDED)
    model = fit_with_cutoff(features_df, split, EXTENDED, trees, beta)
    with new_version(spark, output) as version:
        model.save(version.path("model"))
        reloaded = RiskModel.load(spark, version.path("model"))
        written_df = _write_predictions(version, reloaded, features_df, split)
        if not has_same_rows(
            written_df,
            model.predict(features_df.filter(split.after_train))[written_df.columns],
        ):
            raise RuntimeError(
                "the reloaded model does not score as the trained one does"
            )
    return written_df


def train_final_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trees: BoostedTrees = BoostedTrees(),
    beta: float = BETA,
) -> DataFrame:
    """Fit on all labelled rows, tune the cutoff on out-of-fold scores and score current employees.

    Returns 'held_out' rows, each scored by a model trained without that employee, and 'current'
    rows scored by the final model. Writes the `model`, the `predictions` partitioned by `row_role`
    and the out-of-fold `metrics`.
    """
    train_df = read_training_rows(spark, data_dir)
    columns = [*PANEL_KEY, LABEL, "score"]
    model, oof_scores = run_concurrently(
        spark,
        lambda: RiskModel.fit(train_df, CORE, trees),
        lambda: materialize(cross_validate(train_df, CORE, trees).select(*columns)),
    )
    model, _ = model.tuned_on(oof_scores, beta)
    current_scores = model.score(read_current_features(spark, data_dir, LABEL))
    scores_by_role = {
        "held_out": oof_scores,
        "current": current_scores.select(*columns),
    }
    scores = union_all(
        df.withColumn("row_role", lit(role)) for role, df in scores_by_role.items()
    )
    train_size = lit(model.train_rows).cast("bigint").alias("train_rows")
    predictions = model.flag(scores).select(
        "row_role", *PANEL_KEY, LABEL, train_size, *PREDICTION_COLUMNS
    )
    with new_version(spark, output) as version:
        model.save(version.path("model"))
        version.write("metrics", model.measure(model.flag(oof_scores)))
        return version.write("predictions", predictions, ["row_role"])


def predict_resignation(
    spark: SparkSession, data_dir: str, trees: BoostedTrees = BoostedTrees()
) -> DataFrame:
    """Fit on all labelled rows and predict for current employees at the default cutoff.

    Nothing is saved. `train_final_model` also tunes the cutoff, but needs six fits instead of one.
    """
    model = RiskModel.fit(read_training_rows(spark, data_dir), CORE, trees)
    return model.predict(read_current_features(spark, data_dir)).select(
        *PANEL_KEY, *PREDICTION_COLUMNS
    )


def score_current_staff(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    split: Split = Split(),
    trees: BoostedTrees = BoostedTrees(),
    beta: float = BETA,
) -> DataFrame:
    """Train a model, save it to `<output>/training`, then reload it to score current employees."""
    output = output_folder(spark, output)
    features_df = read_training_rows(spark, data_dir, split.valid_end)
    model = fit_with_cutoff(features_df, split, CORE, trees, beta)
    with new_version(spark, f"{output}/training") as version:
        model.save(version.path("model"))
    return score_with_saved_model(spark, data_dir, version.path("model"), output)


def score_with_saved_model(
    spark: SparkSession, data_dir: str, model_path: str, output: str | None = None
) -> DataFrame:
    """Score all employees in the panel's latest year with a saved model, without refitting.

    Writes to `<output>/scores`, partitioned by year and site. Only the scored year is overwritten.
    """
    model = RiskModel.load(spark, model_path)
    features_df = read_current_features(
        spark, data_dir, *CATEGORIES, features=model.features
    )
    scores = materialize(
        model.predict(features_df).select(*PANEL_KEY, *CATEGORIES, *PREDICTION_COLUMNS)
    )
    table = YearlyTable(spark, f"{output_folder(spark, output)}/scores")
    table.replace_years(partition_by_site(scores), subfolders=[SITE_FOLDER])
    return scores


def score_messy_records(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    split: Split = Split(),
    trees: BoostedTrees = BoostedTrees(),
    beta: float = BETA,
) -> DataFrame:
    """Train on the raw extracts, save the model to `<output>/training` and score all raw records."""
    output = output_folder(spark, output)
    predict_resignations_end_to_end(
        spark, data_dir, f"{output}/training", split, trees, beta
    )
    model_path = current_version(spark, f"{output}/training").path("model")
    return score_raw_records(spark, data_dir, model_path, f"{output}/scoring")


def score_raw_records(
    spark: SparkSession, data_dir: str, model_path: str, output: str | None = None
) -> DataFrame:
    """Clean and score subsidiary and branch office records with a saved model, without refitting.

    Each `source` ('extract' or 'branch') gets one score per employee and year after the training
    period, using only that source's history. Writes `predictions` partitioned by source and year,
    records with missing keys to `quarantine` and malformed lines to `refused_lines`.
    """
    model = RiskModel.load(spark, model_path)

    def score_source(source: str, panel: DataFrame) -> DataFrame:
        features_df = history_features(panel).filter(
            col("yr") > model.preprocessor.last_year
        )
        columns = [*PANEL_KEY, *CATEGORIES, LABEL, *PREDICTION_COLUMNS]
        return model.predict(features_df).select(lit(source).alias("source"), *columns)

    with new_version(spark, output) as version:
        extracts = clean_extracts(data_dir, version, by_employee=True)
        branches = clean_branch_lines(data_dir, version)
        predictions = score_source("extract", extracts).union(
            score_source("branch", branches)
        )
        return version.write("predictions", predictions, ["source", "yr"])


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    split: Split = Split(),
    trees: BoostedTrees = BoostedTrees(),
    beta: float = BETA,
    champion_path: str | None = None,
) -> DataFrame:
    """Train a challenger and promote it only if it beats the champion's F-beta on the test year.

    `output` is a `ModelRegistry` path. The champion is loaded from `champion_path`, defaulting to
    the active model. If neither is available, it is trained on one less year of data. Both models
    are registered with their metrics before either is activated.
    """
    registry = ModelRegistry(spark, output_folder(spark, output))
    if not champion_path and registry.has_active():
        champion_path = registry.active_path()
    features_df = read_training_rows(spark, data_dir, split.test_end)
    splits = {"champion": Split.testing_on(split.train_end + 1), "challenger": split}

    def evaluate_candidate(name: str) -> tuple[RiskModel, dict]:
        if name == "champion" and champion_path:
            saved_model = RiskModel.load(
                spark, champion_path, judged_after=split.valid_end
            )
            model = replace(saved_model, beta=beta)
            labelled_df = read_test_rows(spark, data_dir, split, model.features)
        else:
            model = fit_with_cutoff(features_df, splits[name], CORE, trees, beta)
            labelled_df = features_df
        return model, {"model_name": name, **model.test(labelled_df.filter(split.test))}

    champion, challenger = (
        {**result, "version": registry.register(model, result)}
        for model, result in map_concurrently(spark, evaluate_candidate, splits)
    )
    winner = challenger if challenger["fbeta"] > champion["fbeta"] else champion
    registry.activate(winner["version"])
    return create_small_df(
        spark,
        [
            {**result, "is_active": result is winner}
            for result in (champion, challenger)
        ],
        "model_name string, train_rows bigint, test_rows bigint, test_leavers bigint, cutoff int,"
        " tp bigint, fp bigint, fn bigint, fbeta double, is_active boolean",
    )


def _build_core_features(panel: DataFrame) -> DataFrame:
    return materialize(history_features(panel).select(*PANEL_KEY, *CORE.columns, LABEL))


def _write_predictions(
    version: Version, model: RiskModel, features_df: DataFrame, split: Split
) -> DataFrame:
    predictions = model.predict(features_df.filter(split.after_train))
    written_df = version.write(
        "predictions",
        predictions.select(*PANEL_KEY, LABEL, *PREDICTION_COLUMNS),
        ["yr"],
    )
    version.write("metrics", model.measure(written_df.filter(split.test)))
    return written_df
