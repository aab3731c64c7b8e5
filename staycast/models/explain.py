"""Explain a fitted model from its splits and by scoring perturbed copies of its input.

The perturbed copies of a row are generated within its partition and scored in one pass.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import zip_longest

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    inline,
    lead,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from staycast.functions.numbers import finite
from staycast.functions.scoring import is_labelled, score_bucket
from staycast.models.learners import with_score
from staycast.models.risk_model import RiskModel
from staycast.operators.calibration import apply_calibration
from staycast.operators.metrics import fbeta, ranking_quality
from staycast.operators.preparation import class_weights, fill_missing
from staycast.operators.relational import create_small_df
from staycast.settings import LABEL, PANEL_KEY, SEED
from staycast.sources.scratch import materialize
from staycast.sources.tables import require_columns

_ROWS_PER_SHUFFLE_GROUP = 10_000


def rank_feature_importances(
    spark: SparkSession, importances: Mapping[str, float], n_train_rows: int
) -> DataFrame:
    """Rank features by descending importance, breaking ties by name."""
    ranked = sorted(importances.items(), key=lambda entry: (-entry[1], entry[0]))
    records = [
        {
            "feature": name,
            "train_rows": n_train_rows,
            "importance": importance,
            "factor_rank": rank,
        }
        for rank, (name, importance) in enumerate(ranked, 1)
    ]
    schema = "feature string, train_rows bigint, importance double, factor_rank int"
    return create_small_df(spark, records, schema)


def feature_importance(spark: SparkSession, model: RiskModel) -> DataFrame:
    """Return each feature's share of the total split gain in a tree model."""
    importances = model.classifier.stages[-1].featureImportances.toArray().tolist()
    return rank_feature_importances(
        spark, dict(zip(model.inputs, importances)), model.train_rows
    )


def losses_by_tree(model: RiskModel, prepared_df: DataFrame) -> list[float]:
    """Return the mean log loss (natural log) after each boosting iteration.

    `prepared_df` must have a `weight` column and no missing feature values.
    """
    *feature_stages, gbt_model = model.classifier.stages
    deviances = gbt_model.evaluateEachIteration(
        PipelineModel(feature_stages).transform(prepared_df)
    )
    return [deviance / 2 for deviance in deviances]


def learning_curve(
    model: RiskModel, train_df: DataFrame, validation_df: DataFrame
) -> DataFrame:
    """Return the class-balanced training and validation loss after each boosting iteration.

    `train_df` must already be preprocessed and weighted as it was for fitting.
    """
    prepared_validation_df = model.preprocessor.transform(class_weights(validation_df))
    train_losses = losses_by_tree(model, train_df)
    valid_losses = (
        [] if validation_df.isEmpty() else losses_by_tree(model, prepared_validation_df)
    )
    records = [
        {"n_trees": n_trees, "train_loss": train_loss, "valid_loss": valid_loss}
        for n_trees, (train_loss, valid_loss) in enumerate(
            zip_longest(train_losses, valid_losses), 1
        )
    ]
    schema = "n_trees int, train_loss double, valid_loss double"
    return create_small_df(validation_df.sparkSession, records, schema)


def permutation_importance(
    model: RiskModel, df: DataFrame, seed: int = SEED
) -> DataFrame:
    """Return the drop in F-beta and ROC AUC when each feature in turn is permuted across rows."""
    labelled_df = df.filter(is_labelled())
    n_rows = labelled_df.count()
    permuted_df = with_permuted_columns(
        model.preprocessor.transform(labelled_df), model.inputs, n_rows, seed
    )
    overrides = [None, *[(name, col("shuffled")[name]) for name in model.inputs]]
    scored_df = materialize(
        _score_variants(model, permuted_df, overrides).select("variant", LABEL, "score")
    )

    is_flagged = score_bucket() >= model.cutoff
    fbetas = dict(fbeta(scored_df, prediction=is_flagged, by=["variant"]).collect())
    aucs = dict(
        ranking_quality(scored_df, by=["variant"])
        .select("variant", "roc_auc")
        .collect()
    )
    base_fbeta = fbetas.get(0, 0.0)
    base_auc = aucs.get(0)
    records = [
        {
            "feature": name,
            "test_rows": n_rows,
            "base_fbeta": base_fbeta,
            "base_auc": base_auc,
            "fbeta_drop": base_fbeta - fbetas.get(variant, 0.0),
            "auc_drop": None if base_auc is None else base_auc - aucs[variant],
        }
        for variant, name in enumerate(model.inputs, 1)
    ]
    schema = (
        "feature string, test_rows bigint, base_fbeta double, base_auc double,"
        " fbeta_drop double, auc_drop double"
    )
    return create_small_df(df.sparkSession, records, schema)


def with_permuted_columns(
    df: DataFrame, cols: Sequence[str], n_rows: int, seed: int = SEED
) -> DataFrame:
    """Add the struct `shuffled` with another row's `cols`, using each row as a source exactly once.

    Rows are hashed into groups of bounded size, ordered by hash, and cyclically shifted within each
    group. Every row is equally likely to be the source, and no global sort is needed.
    """
    n_groups = max(1, math.ceil(n_rows / _ROWS_PER_SHUFFLE_GROUP))
    row_hash = xxhash64(lit(seed), *PANEL_KEY)
    window = Window.partitionBy(pmod(row_hash, lit(n_groups))).orderBy(
        row_hash, *PANEL_KEY
    )
    values = struct(*cols)
    permuted_values = coalesce(lead(values).over(window), first(values).over(window))
    return df.withColumn("shuffled", permuted_values)


def partial_dependence(
    model: RiskModel, df: DataFrame, grids: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Return the mean score of `df` with one feature at a time set to each value in its grid."""
    points = [
        {"feature": name, "grid_step": step, "set_value": float(value)}
        for name, grid in grids.items()
        for step, value in enumerate(grid, 1)
    ]
    overrides = [(point["feature"], lit(point["set_value"])) for point in points]
    mean_scores_df = (
        _score_variants(model, model.preprocessor.transform(df), overrides)
        .groupBy("variant")
        .agg(count("*").alias("n"), avg("score").alias("mean_score"))
    )
    records = [{"variant": variant, **point} for variant, point in enumerate(points)]
    schema = "variant int, feature string, grid_step int, set_value double"
    grid_df = create_small_df(df.sparkSession, records, schema)
    return (
        grid_df.join(mean_scores_df, "variant", "left")
        .fillna(0, ["n"])
        .orderBy("variant")
        .drop("variant")
    )


def risk_reasons(model: RiskModel, employees_df: DataFrame) -> DataFrame:
    """Score a single year's employees with each feature in turn replaced by its training mean.

    The feature whose replacement lowers an employee's score most gets `reason_rank` 1.
    """
    scored_df = model.score(employees_df).withColumn("actual", struct(*model.inputs))
    actual_values = {name: col("actual")[name] for name in model.inputs}
    reasons = []
    for name in model.inputs:
        ablated_df = scored_df.withColumns(
            {**actual_values, name: lit(model.preprocessor.means[name])}
        )
        scored_df = with_score(model.classifier, ablated_df, f"without_{name}")
        score = col(f"without_{name}").alias("neutral_score")
        reasons.append(struct(score, lit(name).alias("feature")))
    sorted_reasons = posexplode(sort_array(array(*reasons))).alias("place", "reason")
    rank = (col("place") + 1).alias("reason_rank")
    ranked_df = scored_df.select("employee_id", "score", sorted_reasons)
    return ranked_df.select(
        "employee_id", "reason.feature", "score", "reason.neutral_score", rank
    )


def scenario_outcomes(
    model: RiskModel,
    employees_df: DataFrame,
    calibration_df: DataFrame,
    scenarios: Mapping[str, tuple[str, Column]],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the expected leavers per group and scenario. Each scenario overrides one feature.

    `calibration_df` maps model scores to probabilities. `affected` counts the employees whose
    feature value changes, and `leavers_avoided` is relative to the unchanged baseline. Employees
    with a missing value for the feature are not affected.
    """
    require_columns(model.inputs, [name for name, _ in scenarios.values()], "the model")
    encoded_df = model.preprocessor.encoder.transform(employees_df)
    new_values = [
        when(value != finite(name), value) for name, value in scenarios.values()
    ]
    scenario_df = encoded_df.withColumn("new_values", array(*new_values))
    overrides = [
        (name, coalesce(col("new_values")[variant], name))
        for variant, (name, _) in enumerate(scenarios.values())
    ]
    prepared_df = fill_missing(scenario_df, model.preprocessor.means, mark=False)
    scored_df = _score_variants(model, prepared_df, [*overrides, None])

    def sum_expected_leavers(variant: int) -> Column:
        return F.sum(when(col("variant") == variant, col("chance")))

    baseline_variant = len(scenarios)
    is_baseline = col("variant") == baseline_variant
    outcomes = [
        struct(
            lit(scenario).alias("scenario"),
            count_if(is_baseline & col("new_values")[variant].isNotNull()).alias(
                "affected"
            ),
            sum_expected_leavers(variant).alias("expected_leavers"),
            (
                sum_expected_leavers(baseline_variant) - sum_expected_leavers(variant)
            ).alias("leavers_avoided"),
        )
        for variant, scenario in enumerate(scenarios)
    ]
    return (
        apply_calibration(scored_df, calibration_df)
        .groupBy(*group_cols)
        .agg(
            count_if(is_baseline).alias("headcount"), array(*outcomes).alias("outcomes")
        )
        .select(*group_cols, "headcount", inline("outcomes"))
    )


def _score_variants(
    model: RiskModel,
    prepared_df: DataFrame,
    overrides: Sequence[tuple[str, Column] | None],
) -> DataFrame:
    """Score a copy of each row per override, indexed by `variant`. None leaves it unchanged."""
    feature_exprs = {name: col(name) for name in model.inputs}
    for variant, override in enumerate(overrides):
        if override:
            name, value = override
            feature_exprs[name] = when(col("variant") == variant, value).otherwise(
                feature_exprs[name]
            )
    variants_df = prepared_df.withColumn(
        "variant", explode(lit(list(range(len(overrides)))))
    )
    return with_score(model.classifier, variants_df.withColumns(feature_exprs))
