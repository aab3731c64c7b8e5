"""Estimate the treatment effects of retention actions from a randomised controlled trial."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt, struct, when

from staycast.functions.scoring import is_labelled, label_counts

# Standard normal critical value for a two-sided 95% confidence interval.
_Z_95 = 1.96


def trial_effects(
    outcomes: DataFrame, treatment_arms: Sequence[str], control_arm: str
) -> DataFrame:
    """Compute each treatment arm's attrition rate minus that of the control arm.

    A negative `effect` means lower attrition. The 95% confidence interval follows Agresti and Caffo
    (2000) and remains valid for arms with few or no leavers. Unlisted arms and unlabelled rows are
    excluded. Effects are null if there is no control group.
    """
    eligible = outcomes.filter(
        is_labelled() & col("arm").isin(control_arm, *treatment_arms)
    )
    arm_counts = eligible.groupBy("arm").agg(struct(*label_counts()).alias("own"))
    # The unpartitioned window is safe because it holds only one row per listed arm.
    control_counts = F.max(when(col("arm") == control_arm, col("own"))).over(
        Window.partitionBy()
    )
    treated = arm_counts.withColumn("control", control_counts).filter(
        col("arm") != control_arm
    )

    groups = col("own"), col("control")
    rate, control_rate = (group["leavers"] / group["n"] for group in groups)
    (mean, variance), (control_mean, control_variance) = map(
        _adjusted_rate_and_variance, groups
    )
    margin = _Z_95 * sqrt(variance + control_variance)
    return treated.select(
        "arm",
        "own.*",
        rate.alias("attrition_rate"),
        col("control.n").alias("control_n"),
        control_rate.alias("control_rate"),
        (rate - control_rate).alias("effect"),
        (mean - control_mean - margin).alias("effect_low"),
        (mean - control_mean + margin).alias("effect_high"),
    )


def _adjusted_rate_and_variance(group: Column) -> tuple[Column, Column]:
    """Return the Agresti-Caffo adjusted rate (one extra leaver and stayer) and its variance."""
    rate = (group["leavers"] + 1) / (group["n"] + 2)
    return rate, rate * (1 - rate) / (group["n"] + 2)
