"""Threshold-independent score evaluation: ranking quality and probability calibration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from staycast.operators import calibration, metrics
from staycast.plans.inputs import SCORER_YEAR, read_labelled_scores, read_scores
from staycast.settings import LABEL, Split
from staycast.sources.versions import publish_table


def gains_table(spark: SparkSession, data_dir: str, bands: int = 10) -> DataFrame:
    """Compute cumulative gains: the leavers captured from the highest score band down."""
    return metrics.gains_table(
        read_labelled_scores(spark, data_dir), bins=bands, by=SCORER_YEAR
    )


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC and average precision per scorer and year."""
    return metrics.ranking_quality(
        read_labelled_scores(spark, data_dir), by=SCORER_YEAR
    )


def calibration_table(spark: SparkSession, data_dir: str, bands: int = 10) -> DataFrame:
    """Compare scores with observed resignation rates, per score band and overall."""
    return calibration.calibration_table(
        read_labelled_scores(spark, data_dir), SCORER_YEAR, bands
    )


def calibrate_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    split: Split = Split(),
) -> DataFrame:
    """Calibrate scores after the validation year into probabilities that sum to expected leavers.

    Fits an isotonic curve per scorer on data through the validation year and writes `calibration`.
    """
    scores = read_scores(spark, data_dir, LABEL)
    in_fit_period = col("yr") <= split.valid_end
    fitted = calibration.fit_isotonic(scores.filter(in_fit_period), ["scorer"])
    curves = publish_table(fitted, output, "calibration")
    return calibration.apply_calibration(
        scores.filter(~in_fit_period).drop(LABEL), curves, ["scorer"]
    )
