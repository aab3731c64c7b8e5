"""Labels, risk flags and classification metrics. Leavers are the positive class."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import count_if, floor, lit, when

from staycast.functions.numbers import as_column, ratio_or_zero
from staycast.settings import BETA, FLAG_THRESHOLD, LABEL, SCORE_BINS


def is_labelled(label: Column | str = LABEL) -> Column:
    """Return whether the label is a known outcome (0 or 1)."""
    return as_column(label).isin(0, 1)


def label_counts(label: Column | str = LABEL, total: str = "n") -> list[Column]:
    """Return aggregates counting labelled rows (aliased to `total`) and positives (`leavers`)."""
    return [
        count_if(is_labelled(label)).alias(total),
        count_if(as_column(label) == 1).alias("leavers"),
    ]


def is_valid_score(score: Column | str = "score") -> Column:
    """Return whether the score is in [0, 1]. NaN is invalid."""
    return as_column(score).between(0, 1)


def is_flagged(
    score: Column | str = "score", threshold: float = FLAG_THRESHOLD
) -> Column:
    """Return whether the score meets the high-risk threshold. Assumes a valid score."""
    return as_column(score) >= threshold


def score_bucket(score: Column | str = "score", bins: int = SCORE_BINS) -> Column:
    """Bin the score into buckets of width 1/bins, numbered 0 to `bins` inclusive."""
    return floor(as_column(score) * bins).cast("int")


def rescale_around_cutoff(score: Column | str, cutoff: int) -> Column:
    """Rescale the score so that `is_flagged` is true exactly for buckets at or above `cutoff`.

    The mapping is monotonic, though floating-point rounding may introduce ties.
    """
    scaled = as_column(score) * SCORE_BINS
    below = FLAG_THRESHOLD * ratio_or_zero(scaled, lit(cutoff))
    above = (1 - FLAG_THRESHOLD) * ratio_or_zero(
        scaled - cutoff, lit(SCORE_BINS - cutoff)
    )
    return when(scaled < cutoff, below).when(scaled >= cutoff, FLAG_THRESHOLD + above)


def precision_from_counts(tp: Column, fp: Column) -> Column:
    """Return precision, or 0 if there are no predicted positives."""
    return ratio_or_zero(tp, tp + fp)


def recall_from_counts(tp: Column, fn: Column) -> Column:
    """Return recall, or 0 if there are no actual positives."""
    return ratio_or_zero(tp, tp + fn)


def fbeta_from_counts(tp: Column, fp: Column, fn: Column, beta: float = BETA) -> Column:
    """Return F-beta, or 0 if undefined. Uses a single division so equal ratios tie exactly."""
    weighted_tp = (1 + beta**2) * tp
    return ratio_or_zero(weighted_tp, weighted_tp + beta**2 * fn + fp)
