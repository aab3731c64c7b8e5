"""Precision, recall and F-beta at the default threshold, at every threshold and at the optimum."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from staycast.functions.scoring import is_flagged
from staycast.operators import audits, metrics
from staycast.plans.inputs import SCORER_YEAR, read_labelled_scores
from staycast.settings import BETA, CATEGORIES, Split
from staycast.sources.versions import new_version


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts per scorer and year."""
    return metrics.confusion_counts(_read_predictions(spark, data_dir), by=SCORER_YEAR)


def recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall (the share of leavers flagged) per scorer and year."""
    return metrics.recall(_read_predictions(spark, data_dir), by=SCORER_YEAR)


def precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision (the share of flagged employees who resigned) per scorer and year."""
    return metrics.precision(_read_predictions(spark, data_dir), by=SCORER_YEAR)


def fbeta(spark: SparkSession, data_dir: str, beta: float = BETA) -> DataFrame:
    """Compute recall-weighted F-beta per scorer and year."""
    return metrics.fbeta(_read_predictions(spark, data_dir), beta=beta, by=SCORER_YEAR)


def fbeta_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification metrics per scorer and year: overall, by site and by department."""
    predictions = _read_predictions(spark, data_dir, *CATEGORIES)
    return metrics.evaluate_segments(predictions, CATEGORIES, by=SCORER_YEAR)


def fbeta_confidence_interval(
    spark: SparkSession, data_dir: str, beta: float = BETA, level: float = 0.95
) -> DataFrame:
    """Bootstrap F-beta confidence intervals to separate real differences from sampling noise."""
    predictions = _read_predictions(spark, data_dir)
    return audits.fbeta_interval(predictions, by=SCORER_YEAR, beta=beta, level=level)


def threshold_sweep(
    spark: SparkSession, data_dir: str, beta: float = BETA
) -> DataFrame:
    """Report the trade-off between false negatives and false positives at every threshold."""
    return metrics.threshold_sweep(
        read_labelled_scores(spark, data_dir), beta=beta, by=SCORER_YEAR
    )


def best_threshold(spark: SparkSession, data_dir: str, beta: float = BETA) -> DataFrame:
    """Find the best in-sample threshold per scorer and year, to check its stability over time."""
    return metrics.best_threshold(
        threshold_sweep(spark, data_dir, beta), by=SCORER_YEAR
    )


def choose_cutoff_and_evaluate(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    split: Split = Split(),
    beta: float = BETA,
) -> DataFrame:
    """Tune each scorer's threshold on the validation year, then evaluate it on the test year.

    Writes `cutoffs` and `report`. The report includes a baseline that flags every employee.
    """
    scores = read_labelled_scores(spark, data_dir)
    sweep = metrics.threshold_sweep(
        scores.filter(split.valid), beta=beta, by=["scorer"]
    )
    best = metrics.best_threshold(sweep, by=["scorer"])
    with new_version(spark, output) as version:
        cutoffs = version.write(
            "cutoffs",
            best.select("scorer", "cutoff", col("fbeta").alias("valid_fbeta")),
        )
        report = metrics.evaluate_at_cutoffs(
            scores.filter(split.test), cutoffs, ["scorer"], beta
        )
        return version.write("report", report)


def _read_predictions(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_labelled_scores(spark, data_dir, *columns).withColumn(
        "prediction", is_flagged()
    )
