"""Build HR retention lists and plans from risk scores. Score ties go to the lower employee id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    row_number,
    sqrt,
    when,
    year,
)

from staycast.functions.numbers import as_column, sum_or_zero
from staycast.functions.scoring import is_flagged, label_counts, score_bucket
from staycast.operators.history import lag_by_period
from staycast.operators.profiling import PERCENTILE_ACCURACY
from staycast.operators.relational import (
    first_row_per_group,
    null_safe_join,
    top_k_per_group,
    with_group_totals,
    with_running_totals,
)
from staycast.settings import LABEL, PANEL_KEY
from staycast.sources.scratch import materialize


def high_risk_employees(
    scores: DataFrame,
    k: int,
    by: Sequence[str] = (),
    id_col: str = "employee_id",
    score_col: str = "score",
) -> DataFrame:
    """Return the `k` highest-risk employees, overall or per group, numbered by `risk_rank`."""
    return top_k_per_group(scores, by, [desc(score_col), id_col], k, "risk_rank")


def retention_priorities(
    scores: DataFrame,
    dimensions: Sequence[str],
    score_col: str = "score",
    prediction: Column | str | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Dense-rank segments by their number of flagged employees.

    `prediction` is the flag. It defaults to the column of that name if present, else score >= 0.5.
    """
    if prediction is None:
        prediction = (
            "prediction" if "prediction" in scores.columns else is_flagged(score_col)
        )
    flagged = as_column(prediction).cast("boolean")
    segments = materialize(
        scores.groupBy(*by, *dimensions).agg(
            count("*").alias("headcount"),
            count_if(flagged).alias("flagged"),
            avg(flagged.cast("int")).alias("flagged_share"),
            avg(score_col).alias("mean_score"),
        )
    )
    # Rank only distinct counts to keep the window small: n employees yield at most sqrt(2n) + 1.
    rank = row_number().over(Window.partitionBy(*by).orderBy(desc("flagged")))
    ranks = segments.select(*by, "flagged").distinct().withColumn("priority_rank", rank)
    return null_safe_join(segments, ranks, [*by, "flagged"])


def newly_flagged(scores: DataFrame) -> DataFrame:
    """Return flagged employees whom the same scorer scored but did not flag the previous year."""
    previous_score = lag_by_period("score", key=["scorer", "employee_id"])
    lagged = scores.withColumn("previous_score", previous_score)
    return lagged.filter(is_flagged() & ~is_flagged("previous_score"))


def last_exit_years(notices: DataFrame) -> DataFrame:
    """Return each employee's latest `exit_year` across dated exit notices of any type."""
    dated = notices.dropna(subset=["employee_id", "exit_date"])
    return dated.groupBy("employee_id").agg(F.max(year("exit_date")).alias("exit_year"))


def exclude_leavers(rows: DataFrame, exit_years: DataFrame) -> DataFrame:
    """Drop rows whose employee has an exit notice for a year after the row's `yr`."""
    no_future_exit = isnull("exit_year") | (col("exit_year") <= col("yr"))
    return (
        rows.join(exit_years, "employee_id", "left")
        .filter(no_future_exit)
        .select(*rows.columns)
    )


def flags_without_action(
    scores: DataFrame, actions: DataFrame, notices: DataFrame
) -> DataFrame:
    """Return flagged employees with no retention action since they were first flagged.

    Expects one year of scores. Employees with an exit notice for a later year are excluded.
    """
    flagged = (
        scores.filter(is_flagged())
        .groupBy("employee_id")
        .agg(
            F.max("yr").alias("yr"),
            count("*").cast("int").alias("flags"),
            F.max("score").alias("top_score"),
            F.min("scored_at").cast("date").alias("first_flagged"),
        )
    )
    last_action = actions.groupBy("employee_id").agg(
        F.max("acted_at").cast("date").alias("acted")
    )
    return (
        exclude_leavers(flagged, last_exit_years(notices))
        .join(last_action, "employee_id", "left")
        .filter(isnull("acted") | (col("acted") < col("first_flagged")))
        .drop("yr", "acted")
    )


def allocate_budget(
    candidates: DataFrame, budget_pct: int = 5, by: Sequence[str] = ()
) -> DataFrame:
    """Allocate offers of one month's pay by descending risk, up to `budget_pct`% of payroll."""
    eligible = candidates.filter(col("monthly_pay") > 0).withColumn("offers", lit(1))
    order = [desc("score"), "employee_id"]
    ranked = with_running_totals(eligible, by, order, ["offers", "monthly_pay"])
    running_cost, payroll = (
        col(f"{prefix}_monthly_pay") for prefix in ("running", "total")
    )
    within_budget = (
        running_cost.cast("decimal(22)") * 100
        <= payroll.cast("decimal(22)") * budget_pct
    )
    return ranked.filter(within_budget).select(
        *by,
        "employee_id",
        col("running_offers").alias("offer_rank"),
        "score",
        "monthly_pay",
        running_cost.alias("running_cost"),
    )


def expected_leavers(probabilities: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum calibrated probabilities per group. The standard deviation assumes independent exits."""
    probability = col("chance")
    return probabilities.groupBy(*by).agg(
        count("*").alias("headcount"),
        F.sum(probability).alias("expected_leavers"),
        sqrt(F.sum(probability * (1 - probability))).alias("leavers_sd"),
    )


def max_savings_cutoffs(
    scores: DataFrame, months_saved: int, is_validation: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Select the cutoff that maximises savings on `is_validation` rows and test it on the rest.

    Each offer costs one month's pay, and an offer to a leaver saves `months_saved` months of pay on
    average. Ties go to the higher cutoff. A negative saving means it is better to make no offers.
    """
    net_saving = col("monthly_pay") * (months_saved * col(LABEL) - 1)
    aggregates = {
        "valid_offers": count_if(is_validation),
        "valid_saving": sum_or_zero(when(is_validation, net_saving)),
        "test_offers": count_if(~is_validation),
        "test_saving": sum_or_zero(when(~is_validation, net_saving)),
    }
    running_window = Window.partitionBy(*by).orderBy(desc("cutoff"))
    cutoffs = (
        scores.filter(col("monthly_pay") > 0)
        .groupBy(*by, score_bucket().alias("cutoff"))
        .agg(*[expr.alias(name) for name, expr in aggregates.items()])
        .withColumn("occupied", col("valid_offers") > 0)
        .withColumns({name: F.sum(name).over(running_window) for name in aggregates})
        .filter("occupied")
    )
    return first_row_per_group(
        cutoffs.drop("occupied"), by, [desc("valid_saving"), desc("cutoff")]
    )


def capacity_cutoffs(
    scores: DataFrame, by: Sequence[str], capacity: float = 0.05
) -> DataFrame:
    """Estimate each group's (1 - `capacity`) score quantile, with exact counts above and at it."""
    scores = materialize(scores.select(*by, "score"))
    approx_cutoff = percentile_approx("score", 1 - capacity, PERCENTILE_ACCURACY)
    cutoffs = materialize(scores.groupBy(*by).agg(approx_cutoff.alias("score_cutoff")))
    return (
        null_safe_join(scores, cutoffs, by)
        .groupBy(*by)
        .agg(
            count("*").alias("n"),
            F.max("score_cutoff").alias("score_cutoff"),
            count_if(col("score") > col("score_cutoff")).alias("n_above"),
            count_if(col("score") == col("score_cutoff")).alias("n_tied"),
        )
    )


def first_retention_actions(actions: DataFrame) -> DataFrame:
    """For each employee and `yr`, return the first retention action in the following year."""
    dated = actions.dropna(subset=["employee_id", "acted_at"])
    dated = dated.withColumn("yr", year("acted_at").cast("bigint") - 1)
    return first_row_per_group(dated, PANEL_KEY, ["acted_at", "action_id"])


def action_outcomes(scores: DataFrame, actions: DataFrame) -> DataFrame:
    """Compare each action type's attrition rate with the untreated rate, per scorer and flag."""
    peer_keys = ["scorer", "flagged"]
    outcomes = (
        scores.join(first_retention_actions(actions), list(PANEL_KEY), "left")
        .withColumns({"flagged": is_flagged(), "treated": isnotnull("action_id")})
        .groupBy(*peer_keys, "treated", "action_type")
        .agg(
            *label_counts(),
            avg(LABEL).alias("attrition_rate"),
            sum_or_zero("action_cost").alias("total_cost"),
        )
    )
    untreated_rate = F.max(when(~col("treated"), col("attrition_rate")))
    return with_group_totals(outcomes, peer_keys, untreated_rate=untreated_rate)
