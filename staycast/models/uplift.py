"""Estimate the uplift of each retention treatment for each employee.

HR targets employees it already considers at risk, so raw resignation rates make every treatment
look harmful. Outcomes are therefore adjusted for baseline risk. Anything HR knew beyond that risk
still confounds the estimates: they suggest what to test and do not replace a controlled trial.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    ln,
    struct,
    when,
)

from staycast.functions.scoring import is_labelled
from staycast.functions.text import ascii_lower, clean_text
from staycast.models.features import SingleClassError
from staycast.models.learners import Logistic, train_classifier, with_score
from staycast.operators.retention import first_retention_actions
from staycast.settings import LABEL, PANEL_KEY
from staycast.sources.scratch import materialize

TREATMENTS = ("stay_talk", "pay_review", "mentoring", "flexible_hours", "bonus")
NO_TREATMENT = "none"

# Standard deviations of the normal priors, which shrink the effects of rare treatments towards zero.
_BASELINE_PRIOR = 5.0
_SHIFT_PRIOR = 0.5
_SLOPE_PRIOR = 0.1


def with_treatment(
    df: DataFrame, actions: DataFrame, treatments: Sequence[str] = TREATMENTS
) -> DataFrame:
    """Add `measure`: the first treatment in the following year, 'none', or null if unrecognised."""
    action = ascii_lower(clean_text("action_type"))
    treatment = when(isnull("action_id"), NO_TREATMENT).when(
        action.isin(*treatments), action
    )
    joined_df = df.join(first_retention_actions(actions), list(PANEL_KEY), "left")
    return joined_df.select(*df.columns, treatment.alias("measure"))


def recommend_treatments(
    history: DataFrame, employees: DataFrame, min_cases: int = 30
) -> DataFrame:
    """Return the treatment (or 'none') with the lowest resignation probability for each employee.

    Both DataFrames need an out-of-sample baseline `score`; `history` also needs `measure` and the
    label. A logistic regression fits a per-treatment shift and slope on the baseline log odds.
    Treatments with fewer than `min_cases` observed outcomes are not recommended.
    """
    train_df = history.filter(is_labelled() & isnotnull("measure"))
    train_df = materialize(train_df.select("score", "measure", LABEL))
    treatment_stats = (
        train_df.groupBy("measure").agg(count("*"), F.sum(LABEL)).collect()
    )
    counts = {treatment: n for treatment, n, _ in treatment_stats}
    if not 0 < sum(leavers for _, _, leavers in treatment_stats) < sum(counts.values()):
        raise SingleClassError("past outcomes must include both leavers and stayers")

    treatments = sorted(set(counts) - {NO_TREATMENT})
    features = _prior_scaled_features(treatments)
    unit_prior = Logistic(penalty=1 / sum(counts.values()), standardised=False)
    model = train_classifier(
        train_df.withColumns(features), list(features), learner=unit_prior
    )
    candidates = [
        NO_TREATMENT,
        *[name for name in treatments if counts[name] >= min_cases],
    ]
    candidate_structs = [
        struct(lit(name).alias("measure"), lit(counts.get(name, 0)).alias("past_cases"))
        for name in candidates
    ]
    scenarios = employees.select(
        *PANEL_KEY, "score", inline(array(*candidate_structs))
    ).withColumns(features)

    is_untreated = col("measure") == NO_TREATMENT
    sort_key = struct("chance", (~is_untreated).alias("costs"), "measure", "past_cases")
    return (
        with_score(model, scenarios, "chance")
        .groupBy(*PANEL_KEY)
        .agg(
            F.max(when(is_untreated, col("chance"))).alias("chance_without"),
            F.min(sort_key).alias("best"),
        )
        .select(
            *PANEL_KEY,
            col("best.measure").alias("best_action"),
            "chance_without",
            col("best.chance").alias("chance_with"),
            (col("chance_without") - col("best.chance")).alias("uplift"),
            col("best.past_cases").cast("bigint").alias("past_cases"),
        )
    )


def _prior_scaled_features(treatments: Sequence[str]) -> dict[str, Column]:
    """Build features scaled by their prior standard deviations so they can share one L2 penalty."""
    score = least(greatest("score", lit(1e-6)), lit(1 - 1e-6))
    log_odds = ln(score / (1 - score))
    features = {"log_odds": _BASELINE_PRIOR * log_odds}
    for treatment in treatments:
        indicator = (col("measure") == treatment).cast("double")
        features[f"{treatment}_shift"] = _SHIFT_PRIOR * indicator
        features[f"{treatment}_slope"] = _SLOPE_PRIOR * indicator * log_odds
    return features
