"""Test the relational operators on multi-partition data and data skewed by a hot key."""

import itertools
import random
import re
import statistics

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from staycast.jobs import discover_jobs
from staycast.operators import relational
from staycast.operators.cleaning import clean_panel
from staycast.operators.history import history_features
from staycast.operators.peers import exact_medians, mid_percentiles
from staycast.operators.relational import (
    has_hot_key,
    latest_per_key,
    null_safe_join,
    has_same_rows,
    top_k_per_group,
    with_running_totals,
)
from staycast.plans.features.trends import (
    career_move_features,
    quarterly_leave_rate_change,
)
from staycast.plans.inputs import read_current_features, read_current_scores
from staycast.sources.tables import read_table
from tests.awkward import make_edge_case_tables
from tests.support import (
    add_rows,
    assert_matches_sql,
    assert_rows_equal,
    make_df,
    run_in_parallel,
)


@pytest.fixture(scope="module")
def spread(spark):
    """Return a session configured to use cluster-scale query plans on small test data."""
    session = spark.newSession()
    for key, value in {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.coalescePartitions.enabled": "false",
        "adaptive.forceOptimizeSkewedJoin": "false",
        "adaptive.advisoryPartitionSizeInBytes": "8k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "adaptive.skewJoin.skewedPartitionFactor": "2",
    }.items():
        session.conf.set(f"spark.sql.{key}", value)
    return session


@pytest.fixture
def hot_rows(spread):
    key = when(col("id") % 2 == 1, col("id") % 1000)
    return spread.range(0, 60_000, 1, 8).withColumn("key", key)


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_running_totals_accumulate_across_partitions(spread):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", "cold", None]), i, rng.randint(-5, 9))
        for i in range(600)
    ]
    expected = []
    for group in ("hot", "cold", None):
        group_rows = [row for row in reversed(rows) if row[0] == group]
        sums = list(itertools.accumulate(row[2] for row in group_rows))
        expected += [
            (*row, running_total, sums[-1])
            for row, running_total in zip(group_rows, sums)
        ]
    df = make_df(spread, "team string, place int, cost int", rows)
    assert_rows_equal(
        with_running_totals(df, ["team"], [desc("place")], ["cost"]), expected
    )


def test_medians_and_percentiles_are_exact_across_partitions(spread):
    rng = random.Random(2)
    pay_by_team = {
        "large": [rng.randint(0, 400) for _ in range(900)],
        "even": [1, 2, 10, 20],
        "tied": [5, 5, 5, 9],
        None: [7],
    }
    rows = [
        (team, pay) for team, values in pay_by_team.items() for pay in [*values, None]
    ]
    df = make_df(spread, "team string, pay bigint", rows)
    medians = [
        (team, float(statistics.median(values))) for team, values in pay_by_team.items()
    ]
    assert_rows_equal(exact_medians(df, ["team"], "pay", "median"), medians)
    percentiles = [
        (
            team,
            pay,
            (sum(other < pay for other in values) + values.count(pay) / 2)
            / len(values),
        )
        for team, values in pay_by_team.items()
        for pay in set(values)
    ]
    assert_rows_equal(mid_percentiles(df, ["team"], "pay", "place"), percentiles)


def test_latest_per_key_reduces_hot_key_before_shuffle(hot_rows, capsys):
    latest = latest_per_key(hot_rows, ["key"], ["id"])
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial", get_query_plan(latest, capsys)
    )
    assert_rows_equal(latest.filter("key IS NULL"), [(59_998, None)])


@pytest.mark.parametrize("k", [3, 20_000])
def test_top_k_ranks_consistently_for_small_and_large_k(hot_rows, k):
    top_k = top_k_per_group(hot_rows, ["key"], [desc("id")], k, "place").filter(
        "key IS NULL"
    )
    assert_rows_equal(
        top_k, [(60_000 - 2 * rank, None, rank) for rank in range(1, k + 1)]
    )


def test_null_safe_join_matches_nulls_and_splits_skewed_partition(hot_rows, capsys):
    joined = null_safe_join(hot_rows, hot_rows.groupBy("key").count(), ["key"])
    by_key = joined.groupBy("key").agg(F.max("count"), F.max("id"))
    assert (None, 30_000, 59_998) in by_key.collect()
    assert "skew=true" in get_query_plan(by_key, capsys)


def test_has_same_rows_counts_duplicates(spark):
    unique, duplicated = (
        make_df(spark, "a int", [(1,), *[(None,)] * n]) for n in (1, 2)
    )
    assert has_same_rows(duplicated, duplicated) and not has_same_rows(
        unique, duplicated
    )


def test_current_reads_push_down_year_filter_and_prune_columns(
    spark, sample_dir, capsys
):
    read_current_features(spark, sample_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(yr,2023)" in plan and "remark" not in plan
    read_current_scores(spark, sample_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(yr,2025)" in plan and "department" not in plan


@pytest.mark.parametrize(
    "build", [read_current_features, career_move_features, quarterly_leave_rate_change]
)
def test_history_windows_reuse_deduplication_shuffle(spark, sample_dir, capsys, build):
    assert get_query_plan(build(spark, sample_dir), capsys).count("Exchange") == 1


def test_history_windows_reuse_cleaning_shuffle(spark, sample_dir, capsys):
    cleaned = clean_panel(
        read_table(spark, sample_dir, "staff_extracts"), cluster_by="employee_id"
    )
    assert get_query_plan(history_features(cleaned), capsys).count("Exchange") == 1


def test_feature_table_reads_staff_years_once_across_writes(
    spark, sample_dir, monkeypatch
):
    original_write = DataFrameWriter.parquet
    input_files = []

    def record_inputs_and_write(writer, *args, **options):
        input_files.extend(writer._df.inputFiles())
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_inputs_and_write)
    discover_jobs()["build_feature_table"](spark, sample_dir)
    assert sum("staff_years" in path for path in input_files) == 1


def test_has_hot_key_distinguishes_skewed_from_uniform_keys(hot_rows):
    assert has_hot_key(hot_rows, "key") and has_hot_key(
        hot_rows.filter("key = 1"), "key"
    )
    assert not has_hot_key(hot_rows, "id") and not has_hot_key(
        hot_rows.filter("id < 0"), "key"
    )


def test_hot_employee_key_is_reduced_before_first_shuffle(spark, tmp_path, capsys):
    corrections = [
        {"seq": 10**6 + n, "employee_id": 3, "yr": 2020 + n % 4, "job_grade": n % 7}
        for n in range(5_000)
    ]
    data_dir = add_rows(
        tmp_path, staff_years=make_edge_case_tables()["staff_years"] + corrections
    )
    moves = career_move_features(spark, data_dir)
    plan = get_query_plan(moves, capsys)
    assert plan.count("Exchange") == 2 and "Partial" in plan.split("Exchange")[-1]
    assert_matches_sql(moves, "career_move_features", data_dir)


@pytest.mark.parametrize("hot", [False, True])
def test_results_match_with_and_without_skew_handling(
    spark, awkward_dir, monkeypatch, hot
):
    monkeypatch.setattr(relational, "has_hot_key", lambda df, key: hot)
    jobs = discover_jobs()
    names = [
        "build_feature_table",
        "compare_scorers",
        "headcount_movements",
        "quarterly_leave_rate_change",
        "rising_risk_employees",
        "validate_panel",
    ]
    tasks = {
        name: lambda job=jobs[name]: job(spark, awkward_dir).toArrow() for name in names
    }
    for name, future in run_in_parallel(tasks).items():
        assert_matches_sql(future.result(), name, awkward_dir)
