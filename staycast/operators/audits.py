"""Scorer audits: pairwise comparisons, group fairness, lead times and confidence intervals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    datediff,
    explode,
    isnotnull,
    lit,
    pandas_udf,
    sort_array,
    struct,
    when,
    year,
)

from staycast.functions.numbers import ratio_or_zero, sum_or_zero
from staycast.functions.scoring import (
    fbeta_from_counts,
    is_flagged,
    is_labelled,
    is_valid_score,
    recall_from_counts,
)
from staycast.operators.metrics import (
    CONFUSION_COLUMNS,
    best_threshold,
    confusion_counts,
    evaluate_at_cutoffs,
    ranking_quality,
    threshold_sweep,
)
from staycast.operators.relational import (
    latest_per_key,
    null_safe_join,
    stack_categories,
    with_group_totals,
)
from staycast.settings import BETA, LABEL, PANEL_KEY, SEED, Split
from staycast.sources.scratch import materialize


def compare_scorers(scores: DataFrame) -> DataFrame:
    """Compare each pair of scorers on employees scored by both, where the labels match.

    Employees are first aggregated by prediction pattern. Scorers are paired only within those
    patterns, whose number does not grow with the employee count.
    """
    prediction = struct(
        "scorer", is_flagged().alias("flagged"), (col(LABEL) == 1).alias("left")
    )
    patterns = (
        scores.groupBy(*PANEL_KEY)
        .agg(sort_array(collect_list(prediction)).alias("verdicts"))
        .groupBy("yr", "verdicts")
        .count()
    )
    pairs = (
        patterns.withColumn("a", explode("verdicts"))
        .withColumn("b", explode("verdicts"))
        .where((col("a.scorer") < col("b.scorer")) & (col("a.left") == col("b.left")))
    )
    flagged_a = col("a.flagged")
    flagged_b = col("b.flagged")
    resigned = col("a.left")

    def count_where(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("count")))

    def compute_fbeta(flagged: Column) -> Column:
        return fbeta_from_counts(
            count_where(flagged & resigned),
            count_where(flagged & ~resigned),
            count_where(~flagged & resigned),
        )

    scorers = [col("a.scorer").alias("scorer_a"), col("b.scorer").alias("scorer_b")]
    return pairs.groupBy(*scorers, "yr").agg(
        F.sum("count").alias("n"),
        (count_where(flagged_a == flagged_b) / F.sum("count")).alias("agreement"),
        count_where(resigned & flagged_a & flagged_b).alias("caught_both"),
        count_where(resigned & flagged_a & ~flagged_b).alias("caught_only_a"),
        count_where(resigned & ~flagged_a & flagged_b).alias("caught_only_b"),
        count_where(resigned & ~flagged_a & ~flagged_b).alias("missed_both"),
        compute_fbeta(flagged_a).alias("fbeta_a"),
        compute_fbeta(flagged_b).alias("fbeta_b"),
    )


def head_to_head(
    model_scores: DataFrame,
    external_scores: DataFrame,
    split: Split = Split(),
    beta: float = BETA,
) -> DataFrame:
    """Evaluate the model against each external scorer on the test rows they have in common.

    `model_scores` supplies the label. Returns one row per scorer and `side`. Without common
    validation rows no cutoff can be tuned, so only ranking metrics are computed.
    """
    model_df = model_scores.where(is_labelled()).select(
        *PANEL_KEY, LABEL, col("score").alias("model")
    )
    external_df = external_scores.select(
        "scorer", *PANEL_KEY, col("score").alias("outside")
    )
    joined_df = external_df.join(model_df, list(PANEL_KEY)).where(
        split.valid | split.test
    )
    paired_df = materialize(joined_df.drop("employee_id"))
    long_df = paired_df.unpivot(
        ["scorer", "yr", LABEL], ["model", "outside"], "side", "score"
    )

    by = ["scorer", "side"]
    test_df = long_df.where(split.test)
    cutoffs = best_threshold(
        threshold_sweep(long_df.where(split.valid), beta=beta, by=by), by
    )
    cutoff_metrics = evaluate_at_cutoffs(
        test_df, cutoffs.select(*by, "cutoff"), by, beta
    )
    return null_safe_join(ranking_quality(test_df, by=by), cutoff_metrics, by)


def fairness_by_group(scores: DataFrame, attributes: Mapping[str, Column]) -> DataFrame:
    """Compute flag rate, recall and false positive rate per scorer, attribute and group."""
    groups = stack_categories(
        scores.withColumns(dict(attributes)),
        list(attributes),
        ["scorer", "score", LABEL],
    ).withColumnsRenamed({"feature": "attribute", "category": "group_value"})
    keys = ["scorer", "attribute", "group_value"]
    counts = confusion_counts(groups, prediction=is_flagged(), by=keys)

    tp, fp, fn, tn = map(col, CONFUSION_COLUMNS)
    n, n_flagged = tp + fp + fn + tn, tp + fp
    return with_group_totals(
        counts, keys[:2], overall=F.sum(n_flagged) / F.sum(n)
    ).select(
        *keys,
        n.alias("n"),
        (n_flagged / n).alias("flag_rate"),
        recall_from_counts(tp, fn).alias("recall_score"),
        ratio_or_zero(fp, fp + tn).alias("false_alarm_rate"),
        ratio_or_zero(n_flagged / n, "overall").alias("flag_ratio"),
    )


def is_resignation_notice() -> Column:
    """Return whether an exit notice is a resignation with a non-null `employee_id`."""
    return (col("exit_type") == "resignation") & isnotnull("employee_id")


def latest_scores_before_notice(notices: DataFrame, score_log: DataFrame) -> DataFrame:
    """Return each scorer's latest valid score before the first notice of each resignation.

    This is an as-of join. Notices are first deduplicated by employee and exit year to limit join
    fan-out. A resignation with no prior score keeps one row.
    """
    resignation_key = ["employee_id", "exit_year"]
    resignations = materialize(
        notices.where(is_resignation_notice() & isnotnull("exit_date"))
        .groupBy("employee_id", year("exit_date").alias("exit_year"))
        .agg(F.min("noticed_at").alias("noticed_at"))
    )
    joined_df = null_safe_join(
        score_log.where(is_valid_score()), resignations, ["employee_id"], "inner"
    )
    prior_scores = joined_df.where(col("scored_at") < col("noticed_at")).drop(
        "noticed_at"
    )
    latest_scores = latest_per_key(
        prior_scores, [*resignation_key, "scorer"], ["scored_at", "score_id"]
    )
    lead_days = datediff(col("noticed_at").cast("date"), col("scored_at").cast("date"))
    return resignations.join(latest_scores, resignation_key, "left").select(
        *resignation_key,
        "scorer",
        "score",
        coalesce(is_flagged(), lit(False)).alias("warned"),
        lead_days.alias("lead_days"),
    )


def fbeta_interval(
    df: DataFrame,
    prediction: Column | str = "prediction",
    by: Sequence[str] = (),
    beta: float = BETA,
    level: float = 0.95,
    n_resamples: int = 50_000,
    seed: int = SEED,
) -> DataFrame:
    """Compute F-beta with a percentile bootstrap confidence interval (Efron, 1979).

    F-beta depends only on a resample's four confusion counts, which follow a multinomial
    distribution. Sampling the counts directly gives the same bootstrap without copying rows.
    """
    quantiles = [(1 - level) / 2, (1 + level) / 2]

    def bootstrap_bounds(counts: np.ndarray) -> np.ndarray:
        n = counts.sum()
        samples = np.random.default_rng(seed).multinomial(
            n, counts / max(n, 1), n_resamples
        )
        numerator = (1 + beta**2) * samples[:, 0]
        denominator = numerator + samples[:, 1] + beta**2 * samples[:, 2]
        return np.quantile(
            np.divide(
                numerator, denominator, out=np.zeros(n_resamples), where=denominator > 0
            ),
            quantiles,
        )

    @pandas_udf("array<double>")
    def bounds_udf(counts: pd.Series) -> pd.Series:
        return counts.map(bootstrap_bounds)

    tp, fp, fn, tn = map(col, CONFUSION_COLUMNS)
    return (
        confusion_counts(df, prediction=prediction, by=by)
        .withColumn("bounds", bounds_udf(array(tp, fp, fn, tn)))
        .select(
            *by,
            (tp + fp + fn + tn).alias("n"),
            fbeta_from_counts(tp, fp, fn, beta).alias("fbeta"),
            col("bounds")[0].alias("fbeta_low"),
            col("bounds")[1].alias("fbeta_high"),
        )
    )
