"""Build the feature table for model training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from staycast.functions.hashing import fold_of
from staycast.functions.scoring import is_labelled
from staycast.operators import preparation
from staycast.operators.encoding import TargetEncoder
from staycast.operators.relational import create_small_df
from staycast.plans.inputs import read_history, read_panel
from staycast.settings import (
    CATEGORIES,
    HISTORY_INPUTS,
    LABEL,
    PANEL_KEY,
    SMOOTHING,
    Split,
)
from staycast.sources.scratch import materialize
from staycast.sources.versions import new_version, publish_table


def split_by_period(
    spark: SparkSession, data_dir: str, split: Split = Split()
) -> DataFrame:
    """Assign each employee-year to 'train', 'valid' or 'test' for out-of-time evaluation."""
    panel = read_panel(spark, data_dir, LABEL)
    return preparation.split_by_period(panel, "yr", split.train_end, split.valid_end)


def build_feature_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    split: Split = Split(),
    smoothing: float = SMOOTHING,
) -> DataFrame:
    """Compute the split, fold, rating and leave changes, and target encodings per employee-year.

    Training rows are encoded out of fold, and holdout rows from the full training set. Writes
    `features` partitioned by split, and `encodings` for `TargetEncoder.load` at scoring time.
    """
    history = read_history(spark, data_dir, *CATEGORIES, LABEL).drop(*HISTORY_INPUTS)
    panel = materialize(history.withColumn("fold", fold_of()))
    encoder = TargetEncoder.fit(
        panel.filter(split.train), CATEGORIES, LABEL, "fold", smoothing
    )
    encoded = encoder.transform(panel, when(split.train, col("fold")))
    features = preparation.split_by_period(
        encoded, "yr", split.train_end, split.valid_end
    ).select(
        *PANEL_KEY,
        "split",
        "fold",
        "perf_change_1",
        "perf_change_2",
        "leave_rate",
        "leave_rate_change",
        "site_code_te",
        "department_te",
        LABEL,
    )
    with new_version(spark, output) as version:
        encoder.save(version.path("encodings"))
        return version.write("features", features, ["split"])


def impute_missing(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    split: Split = Split(),
) -> DataFrame:
    """Impute numeric features with their training means and add missing-value indicators.

    Writes `fill_values` for reuse at scoring time.
    """
    features = ["perf_score", "overtime_hours", "training_hours", "commute_km"]
    panel = materialize(read_panel(spark, data_dir, *features, LABEL))
    fill_values = preparation.fit_fill_values(
        panel.filter(split.train & is_labelled()), features
    )
    records = [
        {"feature": name, "fill_value": value} for name, value in fill_values.items()
    ]
    publish_table(
        create_small_df(spark, records, "feature string, fill_value double"),
        output,
        "fill_values",
    )
    columns = [column for name in features for column in (name, f"{name}_missing")]
    return preparation.fill_missing(panel, fill_values).select(*PANEL_KEY, *columns)


def class_weights(
    spark: SparkSession, data_dir: str, split: Split = Split()
) -> DataFrame:
    """Compute balanced class weights so leavers and stayers have equal total training weight."""
    train = materialize(read_panel(spark, data_dir, LABEL).filter(split.train))
    return preparation.class_weights(train)
