"""Multivariate analysis of resignation risk factors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from staycast.models import effects, profiles
from staycast.operators.preparation import standardise
from staycast.plans.inputs import read_history, read_labelled_panel
from staycast.settings import CATEGORIES, LABEL, PANEL_KEY, SEED
from staycast.sources.scratch import materialize
from staycast.sources.versions import new_version

_PROFILE_Z_COLUMNS = {
    "perf_change_1": "z_perf",
    "leave_rate_change": "z_leave",
    "tenure_years": "z_tenure",
    "overtime_hours": "z_overtime",
}


def logistic_factor_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each factor's odds ratio for resignation, controlling for the other factors."""
    attributes = ["tenure_years", "overtime_hours", "commute_km"]
    df = read_history(spark, data_dir, *attributes, LABEL)
    return effects.odds_ratios(df, [*attributes, "perf_change_1", "leave_rate_change"])


def site_department_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate additive site and department effects, each adjusted for the other."""
    return effects.additive_effects(
        read_labelled_panel(spark, data_dir, *CATEGORIES), CATEGORIES
    )


def leaver_profiles(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    groups: int = 4,
    seed: int = SEED,
) -> DataFrame:
    """Cluster past leavers on standardised risk factors, to plan retention for each cluster.

    Writes cluster assignments to `leavers`, and cluster sizes and feature means to `profiles`.
    """
    df = read_history(spark, data_dir, "tenure_years", "overtime_hours", LABEL)
    leavers = materialize(
        df.filter(col(LABEL) == 1).select(*PANEL_KEY, *_PROFILE_Z_COLUMNS)
    )
    features = list(_PROFILE_Z_COLUMNS.values())
    standardised = standardise(leavers.withColumnsRenamed(_PROFILE_Z_COLUMNS), features)
    clustered = profiles.assign_profiles(standardised, features, groups, seed=seed)
    with new_version(spark, output) as version:
        assignments = version.write("leavers", clustered)
        version.write("profiles", profiles.describe_profiles(assignments, features))
    return assignments
