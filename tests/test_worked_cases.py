"""Tests for reports on small synthetic datasets with hand-calculated expected results."""

import math
from datetime import date, datetime

import pytest

from staycast.jobs import discover_jobs
from staycast.operators.retention import retention_priorities
from tests.support import add_rows, assert_rows_equal, make_df


def records(column_names, *rows, **shared_values):
    return [
        dict(zip(column_names.split(), row, strict=True)) | shared_values
        for row in rows
    ]


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: discover_jobs()[job](
        spark, add_rows(tmp_path, **tables)
    )


def test_audit_flags_labels_inconsistent_with_exit_notices(run):
    labels = records(
        "employee_id resigned", *enumerate([1, 0, 1, 1, 0, None]), yr=2022, seq=1
    )
    exit_date = date(2023, 6, 30)
    earlier_ts = datetime(2023, 1, 1)
    later_ts = datetime(2023, 2, 1)
    notices = records(
        "notice_id employee_id exit_type exit_date noticed_at",
        (10, 0, "resignation", exit_date, earlier_ts),
        (11, 1, "resignation", exit_date, earlier_ts),
        (12, 2, "resignation", date(2024, 1, 1), earlier_ts),
        (13, 3, "retirement", exit_date, later_ts),
        (14, 3, "resignation", exit_date, earlier_ts),
        (15, 5, "resignation", exit_date, earlier_ts),
    )
    expected = [
        (1, 2022, 0, "unlabelled_resignation", 11, exit_date),
        (2, 2022, 1, "no_notice", None, None),
        (3, 2022, 1, "other_exit", 13, exit_date),
    ]
    assert_rows_equal(
        run("audit_labels", staff_years=labels, exit_notices=notices), expected
    )


def test_code_repairs_require_unique_match(run):
    site_codes = ["A01", " A01", " A01", "b02\t", "aB", "7", None]
    repairs_df = run(
        "suggest_code_repairs",
        staff_years=records(
            "employee_id site_code", *enumerate(site_codes), yr=2022, department="Sales"
        ),
        sites=[
            {"site_code": code} for code in ("A01", "a01", "B02", "ab", "AB", "007")
        ],
        departments=[{"department": "SALES"}],
    )
    site_repairs = [
        (" A01", 2, "A01"),
        ("b02\t", 1, "B02"),
        ("aB", 1, None),
        ("7", 1, None),
    ]
    assert_rows_equal(
        repairs_df,
        [
            ("department", "Sales", 7, "SALES"),
            *[("site_code", *x) for x in site_repairs],
        ],
    )


def test_team_turnover_excludes_employees_own_record(run):
    prior_year_rows = [(1, 1, 1), (2, 1, 0), (3, 1, 1), (4, 1, None), (5, 1, 0)]
    panel = records("employee_id manager_id resigned", *prior_year_rows, yr=2021)
    panel += records("employee_id manager_id", (2, 9), (3, 9), (4, 9), (6, 1), yr=2022)
    expected = [(2, 2, 1, 0.5, True), (3, 2, 0, 0.0, True), (4, 3, 1, 1 / 3, True)]
    result_df = run("team_turnover_features", staff_years=panel)
    assert_rows_equal(
        result_df.filter("yr = 2022").drop("yr"), [*expected, (6, *[None] * 4)]
    )


def test_cost_optimal_cutoff_maximises_savings(run):
    # Cumulative savings in 2023 are 500, 300, 800 and -200. In 2024, two offers net 1000 - 100.
    employees = records(
        "employee_id yr score resigned monthly_pay",
        *[(1, 2023, 0.9, 1, 100), (2, 2023, 0.8, 0, 200), (3, 2023, 0.5, 1, 100)],
        *[(4, 2023, 0.25, 0, 1000), (5, 2024, 0.5, 1, 200), (6, 2024, 0.7, 0, 100)],
        (7, 2024, 0.499, 1, 900),
        scorer="vendor",
    )
    result_df = run(
        "cost_optimal_cutoff", staff_years=employees, outside_scores=employees
    )
    assert_rows_equal(result_df, [("vendor", 500, 3, 800, 2, 900)])


def test_standardised_attrition_adjusts_for_tenure_mix(run):
    # Two of the four new hires resign; neither of the two long-tenured employees does.
    employees = [
        ("A", 0, 1),
        ("A", 0, 1),
        ("A", 0, 0),
        ("B", 0, 0),
        ("B", 9, 0),
        ("C", 9, 0),
    ]
    rows_with_ids = [(i, *employee) for i, employee in enumerate(employees)]
    panel = records(
        "employee_id department tenure_years resigned", *rows_with_ids, yr=2022
    )
    expected = [
        (2022, "A", 3, 2, 1.5, 4 / 3, 0.5 / math.sqrt(0.75)),
        (2022, "B", 2, 0, 0.5, 0.0, -1.0),
        (2022, "C", 1, 0, 0.0, None, None),
    ]
    assert_rows_equal(run("standardised_attrition", staff_years=panel), expected)


def test_regretted_attrition_counts_top_rated_leavers(run):
    panel = records(
        "employee_id perf_score resigned monthly_pay",
        *[(1, 4.0, 1, 300), (2, 4.5, 1, None), (3, 5.0, 0, 500), (4, 3.9, 1, 100)],
        *[(5, 2.0, 0, 100), (6, math.nan, 1, 700), (7, 5.0, None, 900)],
        yr=2022,
    )
    expected = [(2022, None, 3, 2, 2 / 3, 0.5, 300)]
    assert_rows_equal(run("regretted_attrition", staff_years=panel), expected)


def test_returning_leavers_reports_rehire_metrics(run):
    panel = records(
        "employee_id", [1], [2], [3], [4], yr=2019, resigned=1, monthly_pay=100
    )
    panel += records(
        "employee_id yr monthly_pay", (1, 2021, 120), (2, 2023, 150), (3, 2020, 999)
    )
    assert_rows_equal(
        run("returning_leavers", staff_years=panel), [(2019, None, 4, 1, 2, 2.0, 1.35)]
    )


def test_trial_compares_arms_to_control_using_latest_assignments(run):
    panel = records(
        "employee_id resigned", *enumerate([0, 0, 1, 0, None, 1]), yr=2022, seq=1
    )
    assignments = records(
        "draw_id employee_id arm",
        *[(1, 0, "none"), (2, 0, "bonus"), (3, 1, "bonus"), (3, 1, "bonus")],
        *[
            (4, 2, "none"),
            (5, 3, "none"),
            (6, 4, "none"),
            (7, 5, "bonsu"),
            (8, 9, "bonus"),
        ],
        yr=2022,
    )
    # Agresti-Caffo interval: adding one leaver and one stayer to each arm gives 1/4 versus 2/4.
    margin = 1.96 * math.sqrt(3 / 64 + 4 / 64)
    expected = [("bonus", 2, 0, 0.0, 2, 0.5, -0.5, -0.25 - margin, -0.25 + margin)]
    assert_rows_equal(
        run("retention_trial_effects", staff_years=panel, retention_trial=assignments),
        expected,
    )


def test_trial_effects_are_null_without_control_group(run):
    panel = records("employee_id resigned", (1, 1), yr=2022, seq=1)
    assignments = records("draw_id employee_id arm", (1, 1, "bonus"), yr=2022)
    expected = [("bonus", 1, 1, 1.0, None, None, None, None, None)]
    assert_rows_equal(
        run("retention_trial_effects", staff_years=panel, retention_trial=assignments),
        expected,
    )


def test_retention_priorities_use_prediction_column_when_available(spark):
    rows = [("A", 0.55, 0), ("A", 0.55, 0), ("B", 0.9, 1)]
    scores_df = make_df(spark, "team string, risk double, prediction int", rows)
    expected_from_predictions = [("A", 2, 0, 0.0, 0.55, 2), ("B", 1, 1, 1.0, 0.9, 1)]
    assert_rows_equal(
        retention_priorities(scores_df, ["team"], "risk"), expected_from_predictions
    )
    renamed_df = scores_df.withColumnRenamed("prediction", "flag")
    assert_rows_equal(
        retention_priorities(renamed_df, ["team"], "risk", "flag"),
        expected_from_predictions,
    )
    expected_from_default_cutoff = [("A", 2, 2, 1.0, 0.55, 1), ("B", 1, 1, 1.0, 0.9, 2)]
    assert_rows_equal(
        retention_priorities(renamed_df, ["team"], "risk"), expected_from_default_cutoff
    )
