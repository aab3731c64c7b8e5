"""Workforce analytics: attrition, retention, headcount movements and projections."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    explode,
    get,
    grouping,
    grouping_id,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lead,
    lit,
    sequence,
    sqrt,
    stack,
    struct,
    trunc,
    try_divide,
    try_subtract,
    when,
    year,
)

from staycast.functions.hashing import distinct_sketch
from staycast.functions.numbers import finite, sum_or_zero
from staycast.functions.scoring import is_labelled, label_counts
from staycast.operators.hierarchy import sum_descendants
from staycast.operators.history import lag_by_period, next_year_value, history_window
from staycast.operators.relational import (
    distinct_years,
    first_row_per_group,
    latest_per_key,
    null_safe_join,
    union_all,
    with_group_totals,
)
from staycast.settings import LABEL, PANEL_KEY
from staycast.sources.scratch import materialize


def attrition_by_segment(
    df: DataFrame, dims: Mapping[str, str], label: str = LABEL
) -> DataFrame:
    """Roll up yearly headcount, leavers and attrition rate over `dims` (level name to column).

    `row_level` holds the row's finest grouping level, or 'total'. It distinguishes a subtotal
    from a null category.
    """
    columns = list(dims.values())
    grouping_sets = [["yr", *columns[:depth]] for depth in range(len(columns) + 1)]
    level = lit("total")
    for name, column in dims.items():
        level = when(grouping(column) == 0, name).otherwise(level)
    return (
        df.filter(is_labelled(label))
        .groupingSets(grouping_sets, "yr", *columns)
        .agg(level.alias("row_level"), *label_counts(label, "headcount"))
        .select(
            "yr",
            "row_level",
            *columns,
            "headcount",
            "leavers",
            _attrition_rate("headcount"),
        )
    )


def standardised_attrition(
    df: DataFrame, by: Sequence[str], strata: Sequence[str]
) -> DataFrame:
    """Compare observed and expected leavers per group and year, adjusting for `strata`.

    Uses indirect standardisation: each employee's expected rate is that of their stratum in that
    year. `z_score` is the excess in standard deviations, assuming independent resignations.
    """
    counts = df.filter(is_labelled()).groupBy("yr", *by, *strata).agg(*label_counts())
    n = col("n")
    rate = col("rate")
    excess = col("leavers") - col("expected_leavers")
    return (
        with_group_totals(counts, ["yr", *strata], rate=F.sum("leavers") / F.sum(n))
        .groupBy("yr", *by)
        .agg(
            F.sum(n).alias("headcount"),
            F.sum("leavers").alias("leavers"),
            F.sum(n * rate).alias("expected_leavers"),
            sqrt(F.sum(n * rate * (1 - rate))).alias("spread"),
        )
        .withColumn("attrition_ratio", try_divide("leavers", "expected_leavers"))
        .withColumn("z_score", try_divide(excess, "spread"))
        .drop("spread")
    )


def regretted_attrition(
    df: DataFrame, by: Sequence[str], top_rating: float
) -> DataFrame:
    """Summarise top-rated leavers and their pay per group, with top and other rated staff rates."""
    is_top_rated = finite("perf_score") >= top_rating
    is_leaver = col(LABEL) == 1
    return (
        df.filter(is_labelled() & is_top_rated.isNotNull())
        .groupBy(*by)
        .agg(
            count_if(is_top_rated).alias("top_staff"),
            count_if(is_top_rated & is_leaver).alias("top_leavers"),
            avg(when(is_top_rated, col(LABEL))).alias("top_rate"),
            avg(when(~is_top_rated, col(LABEL))).alias("other_rate"),
            sum_or_zero(when(is_top_rated & is_leaver, col("monthly_pay"))).alias(
                "monthly_pay_lost"
            ),
        )
    )


def returning_leavers(panel: DataFrame, by: Sequence[str]) -> DataFrame:
    """Summarise rehires per group: leavers who reappear after a gap of at least one year.

    Leavers still in the panel the following year are counted in `never_left` instead.
    """
    gap_years = try_subtract(lead("yr").over(history_window()), "yr") - 1
    pay_ratio = try_divide(lead("monthly_pay").over(history_window()), "monthly_pay")
    is_rehire = col("away") > 0
    return (
        panel.withColumns({"away": gap_years, "pay_ratio": pay_ratio})
        .filter(col(LABEL) == 1)
        .groupBy(*by)
        .agg(
            count("*").alias("leavers"),
            count_if(col("away") == 0).alias("never_left"),
            count_if(is_rehire).alias("returned"),
            avg(when(is_rehire, col("away"))).alias("mean_years_away"),
            avg(when(is_rehire, col("pay_ratio"))).alias("mean_pay_ratio"),
        )
    )


def department_tree_attrition(panel: DataFrame, departments: DataFrame) -> DataFrame:
    """Aggregate yearly headcount and leavers for each listed department and its descendants."""
    key = ["department", "yr"]
    measures = ["n", "leavers"]
    direct_counts = materialize(
        panel.filter(is_labelled()).groupBy(*key).agg(*label_counts())
    )
    years = lit(distinct_years(direct_counts)).cast("array<bigint>")
    nodes = (
        departments.select(
            "department", "parent_department", explode(years).alias("yr")
        )
        .join(direct_counts, key, "left")
        .fillna(0, measures)
    )
    descendant_counts = sum_descendants(
        nodes, "department", "parent_department", measures, by=["yr"]
    )
    parts = [
        direct_counts.join(departments, "department", "left_semi").withColumn(
            "own", col("n")
        ),
        descendant_counts.select(*key, *measures, lit(0).alias("own")),
    ]
    return (
        union_all(parts)
        .groupBy(*key)
        .agg(
            F.sum("own").alias("own_headcount"),
            F.sum("n").alias("headcount"),
            F.sum("leavers").alias("leavers"),
        )
        .filter(col("headcount") > 0)
        .select("*", _attrition_rate("headcount"))
    )


def reporting_line_attrition(panel: DataFrame) -> DataFrame:
    """Count direct and indirect reports, and their resignations, per manager and year."""
    employees = panel.select(
        *PANEL_KEY,
        "manager_id",
        when(is_labelled(), 1).otherwise(0).alias("labelled_reports"),
        when(col(LABEL) == 1, 1).otherwise(0).alias("leavers"),
        lit(1).alias("all_reports"),
    )
    measures = ["all_reports", "labelled_reports", "leavers"]
    return sum_descendants(
        employees, "employee_id", "manager_id", measures, by=["yr"]
    ).select(
        col("employee_id").alias("manager_id"),
        "yr",
        col("children").alias("direct_reports"),
        "all_reports",
        col("levels").cast("int"),
        "labelled_reports",
        "leavers",
        _attrition_rate("labelled_reports"),
    )


def headcount_movements(panel: DataFrame) -> DataFrame:
    """Reconcile each department's opening and closing headcount for consecutive panel years."""
    current_dept = struct("department")
    prev_dept = lag_by_period(current_dept)
    next_dept = next_year_value(current_dept)
    arrival = when(prev_dept.isNull(), "joined").when(
        prev_dept != current_dept, "moved_in"
    )
    departure = (
        when(next_dept.isNull() & (col(LABEL) == 1), "resigned_out")
        .when(next_dept.isNull(), "other_out")
        .when(next_dept != current_dept, "moved_out")
    )
    moves = panel.select(
        "yr", "department", arrival.alias("arrival"), departure.alias("departure")
    )
    # Each row counts towards its own year's closing headcount and the next year's opening one.
    closing = (col("yr"), lit("closing"), col("arrival"))
    opening = (col("yr") + 1, lit("opening"), col("departure"))
    entries = moves.select(
        "department", stack(lit(2), *closing, *opening).alias("yr", "side", "move")
    )
    move_types = ("joined", "moved_in", "moved_out", "resigned_out", "other_out")
    bridge = entries.groupBy("yr", "department").agg(
        count_if(col("side") == "opening").alias("opening"),
        *[
            count_if(col("move") == move_type).alias(move_type)
            for move_type in move_types
        ],
        count_if(col("side") == "closing").alias("closing"),
    )
    has_both_years = (F.sum("opening") > 0) & (F.sum("closing") > 0)
    return (
        with_group_totals(bridge, ["yr"], whole=has_both_years)
        .filter("whole")
        .drop("whole")
    )


def project_headcount(panel: DataFrame, years: int = 5) -> DataFrame:
    """Project the latest year's headcount using historical department transition and exit rates.

    The Markov chain is computed with joins on a sparse table of observed transitions.
    """
    transitions = panel.withColumn("target", next_year_value(struct("department")))
    transition_counts = materialize(
        transitions.groupBy("yr", "department", "target").count()
    )
    is_past = col("yr") < lit(transition_counts.agg(F.max("yr")).first()[0])
    departments = transition_counts.groupBy("department").agg(
        F.sum(when(is_past, col("count"))).alias("past_rows"),
        sum_or_zero(when(~is_past, col("count")))
        .cast("double")
        .alias("expected_headcount"),
    )
    observed_transitions = (
        transition_counts.filter(isnotnull("target"))
        .groupBy("department", col("target.department").alias("target"))
        .agg(F.sum("count").alias("movers"))
    )
    probability = (col("movers") / col("past_rows")).alias("share")
    # Add a self-loop per department, with probability 1 if it has no history and 0 otherwise.
    self_loop = isnull("past_rows").cast("double").alias("share")
    transition_matrix = materialize(
        null_safe_join(observed_transitions, departments, ["department"])
        .select("department", "target", probability)
        .union(
            departments.select(
                "department", col("department").alias("target"), self_loop
            )
        )
    )

    headcount, projections = departments, []
    for years_ahead in range(1, years + 1):
        headcount = materialize(
            null_safe_join(transition_matrix, headcount, ["department"])
            .groupBy(col("target").alias("department"))
            .agg(
                F.sum(col("share") * col("expected_headcount")).alias(
                    "expected_headcount"
                )
            )
        )
        projections.append(headcount.withColumn("years_ahead", lit(years_ahead)))
    return union_all(projections).select(
        "department", "years_ahead", "expected_headcount"
    )


def cohort_retention(
    employees: DataFrame, notices: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Compute cumulative first exits and retention at each year end, by hire year and channel."""
    cohort_key = ["hire_year", "hire_channel"]
    hires = employees.withColumn("hire_year", year("hire_date"))
    hires = hires.filter(col("hire_year").between(first_year, last_year))
    exit_key = ["employee_id", "exit_date"]
    exits = latest_per_key(notices.dropna(subset=exit_key), exit_key, ["notice_id"])

    # Ignore exits before the hire date: they fall outside the employment period being tracked.
    exit_date = when(col("exit_date") >= col("hire_date"), col("exit_date"))
    hires_with_exits = hires.join(exits, "employee_id", "left").withColumn(
        "exit_date", exit_date
    )
    outcomes = (
        first_row_per_group(
            hires_with_exits, ["employee_id"], [asc_nulls_last("exit_date")]
        )
        .groupBy(
            *cohort_key,
            year("exit_date").alias("exit_year"),
            col("exit_type").eqNullSafe("resignation").alias("resigned"),
        )
        .count()
    )

    has_exited = col("exit_year") <= col("yr")
    headcount = col("count")
    retained = col("hires") - col("resignations") - col("other_exits")
    years = sequence(col("hire_year").cast("bigint"), lit(last_year))
    return (
        outcomes.withColumn("yr", explode(years))
        .groupBy(*cohort_key, "yr")
        .agg(
            F.sum(headcount).alias("hires"),
            sum_or_zero(when(has_exited & col("resigned"), headcount)).alias(
                "resignations"
            ),
            sum_or_zero(when(has_exited & ~col("resigned"), headcount)).alias(
                "other_exits"
            ),
        )
        .withColumn("retained_share", retained / col("hires"))
    )


def distinct_staff(timesheets: DataFrame) -> DataFrame:
    """Estimate distinct employees per department and quarter; subtotals merge the HLL sketches."""
    group_cols = ["department", "quarter_start"]
    sketches = (
        timesheets.filter(isnotnull("employee_id"))
        .groupBy("department", trunc("month_start", "quarter").alias("quarter_start"))
        .agg(distinct_sketch("employee_id").alias("sketch"))
    )
    levels = lit(["department_quarter", "department", "quarter"])
    approx_staff = hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_staff")
    grouped = (
        sketches.groupingSets(
            [group_cols, ["department"], ["quarter_start"]], *group_cols
        )
        .agg(get(levels, grouping_id().cast("int")).alias("row_level"), approx_staff)
        .select("row_level", *group_cols, "approx_staff")
    )
    # Unlike a grouping set, a global aggregate returns a row even when the input is empty.
    total = sketches.agg(lit("total").alias("row_level"), approx_staff)
    return grouped.unionByName(total, allowMissingColumns=True)


def _attrition_rate(headcount_col: str) -> Column:
    return try_divide("leavers", headcount_col).alias("attrition_rate")
