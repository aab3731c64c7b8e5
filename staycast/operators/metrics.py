"""Evaluation metrics for scores and predictions. Unlabelled rows are excluded.

`by` lists the grouping columns, and metrics are computed per group. Windows run over score buckets
only, of which a group has at most `bins` + 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, row_number, try_divide, when

from staycast.functions.numbers import as_column, ratio_or_zero, sum_or_zero
from staycast.functions.scoring import (
    fbeta_from_counts,
    is_labelled,
    label_counts,
    precision_from_counts,
    recall_from_counts,
    score_bucket,
)
from staycast.operators.relational import (
    first_row_per_group,
    null_safe_join,
    stack_categories,
    with_running_totals,
)
from staycast.settings import BETA, LABEL, SCORE_BINS

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")


def confusion_counts(
    rows: DataFrame,
    label: str = LABEL,
    prediction: Column | str = "prediction",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the confusion matrix (`tp`, `fp`, `fn`, `tn`) with leavers as the positive class."""
    is_leaver = col(label) == 1
    flagged = as_column(prediction).cast("boolean")
    return (
        rows.filter(is_labelled(label))
        .groupBy(*by)
        .agg(
            count_if(flagged & is_leaver).alias("tp"),
            count_if(flagged & ~is_leaver).alias("fp"),
            count_if(~flagged & is_leaver).alias("fn"),
            count_if(~flagged & ~is_leaver).alias("tn"),
        )
    )


def with_classification_metrics(counts: DataFrame, beta: float = BETA) -> DataFrame:
    """Add `precision_score`, `recall_score` and `fbeta` to confusion counts."""
    tp, fp, fn, _ = map(col, CONFUSION_COLUMNS)
    return counts.withColumns(
        {
            "precision_score": precision_from_counts(tp, fp),
            "recall_score": recall_from_counts(tp, fn),
            "fbeta": fbeta_from_counts(tp, fp, fn, beta),
        }
    )


def with_flag_all_fbeta(counts: DataFrame, beta: float = BETA) -> DataFrame:
    """Add the baseline F-beta of flagging every employee, which a useful model must beat."""
    tp, fp, fn, tn = map(col, CONFUSION_COLUMNS)
    return counts.withColumn(
        "flag_all_fbeta", fbeta_from_counts(tp + fn, fp + tn, lit(0), beta)
    )


def evaluate(
    rows: DataFrame,
    label: str = LABEL,
    prediction: Column | str = "prediction",
    beta: float = BETA,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute confusion counts, precision, recall and F-beta in one pass."""
    return with_classification_metrics(
        confusion_counts(rows, label, prediction, by), beta
    )


def recall(
    rows: DataFrame,
    label: str = LABEL,
    prediction: Column | str = "prediction",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute recall, the fraction of actual leavers who were predicted to leave."""
    return evaluate(rows, label, prediction, by=by).select(*by, "recall_score")


def precision(
    rows: DataFrame,
    label: str = LABEL,
    prediction: Column | str = "prediction",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute precision, the fraction of predicted leavers who actually left."""
    return evaluate(rows, label, prediction, by=by).select(*by, "precision_score")


def fbeta(
    rows: DataFrame,
    label: str = LABEL,
    prediction: Column | str = "prediction",
    beta: float = BETA,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the F-beta score, which treats recall as `beta` times as important as precision."""
    return evaluate(rows, label, prediction, beta, by).select(*by, "fbeta")


def evaluate_segments(
    rows: DataFrame,
    dimensions: Sequence[str],
    prediction: Column | str = "prediction",
    by: Sequence[str] = (),
) -> DataFrame:
    """Run `evaluate` per `dimension` and `segment`, with overall metrics under dimension 'all'."""
    predictions = rows.withColumns(
        {"prediction": as_column(prediction), "all": lit(None)}
    )
    unpivoted = stack_categories(
        predictions, ["all", *dimensions], [*by, LABEL, "prediction"]
    )
    segments = unpivoted.withColumnsRenamed(
        {"feature": "dimension", "category": "segment"}
    )
    return evaluate(segments, by=[*by, "dimension", "segment"])


def threshold_sweep(
    rows: DataFrame,
    label: str = LABEL,
    score_col: str = "score",
    beta: float = BETA,
    bins: int = SCORE_BINS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Evaluate each non-empty score bucket as a cutoff, marking the best F-beta with `is_best`."""
    tp = col("running_leavers")
    n_flagged = col("running_n")
    fn = col("total_leavers") - tp
    counts = _cumulative_bucket_counts(rows, label, score_col, bins, by).select(
        *by,
        col("bucket").alias("cutoff"),
        tp.alias("tp"),
        (n_flagged - tp).alias("fp"),
        fn.alias("fn"),
        (col("total_n") - n_flagged - fn).alias("tn"),
    )
    rank = row_number().over(Window.partitionBy(*by).orderBy(*_best_threshold_order()))
    return with_classification_metrics(counts, beta).withColumn("is_best", rank == 1)


def best_threshold(sweep: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the sweep row with the highest F-beta per group. Ties go to the higher cutoff."""
    return first_row_per_group(sweep.drop("is_best"), by, _best_threshold_order())


def evaluate_at_cutoffs(
    rows: DataFrame, cutoffs: DataFrame, by: Sequence[str], beta: float = BETA
) -> DataFrame:
    """Add metrics to each row of `cutoffs` by applying its `cutoff` to the group's rows, if any."""
    flagged = col("bucket") >= col("cutoff")
    leavers = col("leavers")
    stayers = col("n") - col("leavers")
    counts = (
        null_safe_join(cutoffs, bucket_counts(rows, by=by), by)
        .groupBy(*cutoffs.columns)
        .agg(
            sum_or_zero(when(flagged, leavers)).alias("tp"),
            sum_or_zero(when(flagged, stayers)).alias("fp"),
            sum_or_zero(when(~flagged, leavers)).alias("fn"),
            sum_or_zero(when(~flagged, stayers)).alias("tn"),
        )
    )
    return with_flag_all_fbeta(with_classification_metrics(counts, beta), beta)


def gains_table(
    rows: DataFrame,
    label: str = LABEL,
    score_col: str = "score",
    bins: int = 10,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute cumulative gains and lift per score band, accumulating from the highest band down."""
    contacted_share = col("running_n") / col("total_n")
    reached_share = ratio_or_zero("running_leavers", "total_leavers")
    return _cumulative_bucket_counts(rows, label, score_col, bins, by).select(
        *by,
        col("bucket").alias("band"),
        "n",
        "leavers",
        contacted_share.alias("contacted_share"),
        reached_share.alias("reached_share"),
        (reached_share / contacted_share).alias("lift"),
    )


def ranking_quality(
    rows: DataFrame,
    label: str = LABEL,
    score_col: str = "score",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute exact ROC AUC and average precision from running counts over distinct scores."""
    counts = (
        rows.filter(is_labelled(label))
        .groupBy(*by, score_col)
        .agg(*label_counts(label))
    )
    counts = counts.withColumn("stayers", col("n") - col("leavers"))
    cumulative = with_running_totals(
        counts, by, [desc(score_col)], ["leavers", "stayers"]
    )

    stayers_below = col("total_stayers") - col("running_stayers") + col("stayers") / 2
    precision_at_score = col("running_leavers") / (
        col("running_leavers") + col("running_stayers")
    )

    def mean_over_leavers(value: Column) -> Column:
        return try_divide(F.sum(col("leavers") * value), F.sum("leavers"))

    return cumulative.groupBy(*by).agg(
        sum_or_zero("n").alias("n"),
        sum_or_zero("leavers").alias("leavers"),
        try_divide(mean_over_leavers(stayers_below), F.sum("stayers")).alias("roc_auc"),
        mean_over_leavers(precision_at_score).alias("average_precision"),
    )


def bucket_counts(
    rows: DataFrame,
    label: str = LABEL,
    score_col: str = "score",
    bins: int = SCORE_BINS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count the labelled rows (`n`) and `leavers` in each non-empty score `bucket`."""
    bucket = score_bucket(score_col, bins).alias("bucket")
    return (
        rows.filter(is_labelled(label)).groupBy(*by, bucket).agg(*label_counts(label))
    )


def _cumulative_bucket_counts(
    rows: DataFrame, label: str, score_col: str, bins: int, by: Sequence[str]
) -> DataFrame:
    running_window = Window.partitionBy(*by).orderBy(desc("bucket"))
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {
        f"{prefix}_{name}": F.sum(name).over(window)
        for prefix, window in {"running": running_window, "total": total_window}.items()
        for name in ("n", "leavers")
    }
    return bucket_counts(rows, label, score_col, bins, by).withColumns(sums)


def _best_threshold_order() -> list[Column]:
    return [desc("fbeta"), desc("cutoff")]
