"""Test approximation and optimisation jobs against single-node reference results."""

import numpy as np
import pandas as pd
import pytest

from staycast.jobs import discover_jobs
from staycast.models.effects import additive_effects, odds_ratios
from staycast.plans.evaluation.cutoffs import fbeta_confidence_interval
from staycast.plans.inputs import read_labelled_panel
from tests.support import (
    PANEL_SQL,
    SCORES_SQL,
    SQL_FILES,
    add_rows,
    make_df,
    run_sql,
    run_in_parallel,
)

APPROXIMATE_JOBS = [
    "approx_capacity_cutoff",
    "approx_column_profile",
    "approx_distinct_staff",
    "approx_feature_quantiles",
    "fbeta_confidence_interval",
    "leaver_profiles",
    "logistic_factor_odds",
    "site_department_effects",
]
NULL = "<null>"


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def result(spark, data_dir):
    jobs = discover_jobs()
    futures = run_in_parallel(
        {
            name: lambda job=jobs[name]: job(spark, data_dir).toArrow()
            for name in APPROXIMATE_JOBS
        }
    )
    return lambda name: futures[name].result().to_pandas()


@pytest.fixture(scope="module")
def query(data_dir):
    return (
        lambda sql: run_sql(sql, data_dir)
        .to_pandas()
        .replace([np.inf, -np.inf], np.nan)
    )


@pytest.fixture(scope="module")
def panel(query):
    features = query(SQL_FILES["build_feature_table"].read_text(encoding="utf-8"))
    return query(PANEL_SQL).merge(
        features.drop(columns="resigned"), on=["employee_id", "yr"]
    )


def z_scores(pdf):
    non_constant = pdf.loc[:, pdf.nunique() > 1]
    scores = (non_constant - non_constant.mean()) / non_constant.std(ddof=0)
    return scores.reindex(columns=pdf.columns).fillna(0).to_numpy()


def ridge_rates(pdf):
    indicators = pd.get_dummies(
        pdf[["site_code", "department"]].fillna(NULL), dtype=float
    )
    x = indicators.to_numpy()
    prior = pdf.resigned.mean()
    effects = np.linalg.solve(
        x.T @ x + 10 * np.eye(x.shape[1]), x.T @ (pdf.resigned - prior)
    )
    return dict(zip(indicators.columns, prior + effects))


def rates_by_category(effects):
    return dict(
        zip(
            effects.feature + "_" + effects.category.fillna(NULL), effects.adjusted_rate
        )
    )


def test_column_profile_has_exact_counts_and_approximate_cardinality(result, query):
    source = query("FROM staff_years")
    profile = result("approx_column_profile")
    assert len(profile) == 8 * source.yr.nunique()
    for row in profile.itertuples():
        values = source.loc[source.yr == row.yr, row.column_name]
        assert (row.n_rows, row.n_null) == (len(values), values.isna().sum())
        assert row.approx_distinct == pytest.approx(values.nunique(), rel=0.03)


def test_approx_distinct_staff_counts_each_employee_once_per_subtotal(result, query):
    exact = query("""
        SELECT ['department_quarter', 'department', 'quarter', 'total']
                 [1 + grouping(department, quarter_start)] AS row_level,
               department, quarter_start, count(DISTINCT employee_id) AS staff
        FROM (SELECT *, date_trunc('quarter', month_start)::DATE AS quarter_start FROM timesheets)
        WHERE employee_id IS NOT NULL GROUP BY CUBE (department, quarter_start)
    """)
    joined = exact.merge(result("approx_distinct_staff"), how="outer")
    assert joined.approx_staff.tolist() == pytest.approx(
        joined.staff.tolist(), rel=0.03
    )


def test_approx_distinct_staff_returns_only_zero_total_when_all_ids_are_null(
    spark, tmp_path
):
    data_dir = add_rows(tmp_path, timesheets=[{"sheet_id": 1, "department": "A"}])
    assert discover_jobs()["approx_distinct_staff"](spark, data_dir).collect() == [
        ("total", None, None, 0)
    ]


def test_approx_quantiles_are_observed_values_within_rank_tolerance(result, panel):
    train = panel[(panel.yr <= 2022) & panel.resigned.isin([0, 1])]
    edges = result("approx_feature_quantiles")
    assert len(edges) == 5 * 99
    for row in edges.itertuples():
        values = train[row.feature].dropna().to_numpy()
        assert row.n == len(values) and row.edge in values
        assert (values < row.edge).sum() <= (row.pct / 100 + 0.001) * row.n + 1
        assert (values <= row.edge).sum() >= (row.pct / 100 - 0.001) * row.n - 1


def test_capacity_cutoffs_approximate_95th_percentile(result, query):
    groups = (
        query(SCORES_SQL)
        .fillna({"site_code": NULL})
        .groupby(["scorer", "yr", "site_code"])
    )
    cutoffs = result("approx_capacity_cutoff").fillna({"site_code": NULL})
    assert len(cutoffs) == len(groups)
    for row in cutoffs.itertuples():
        scores = groups.get_group((row.scorer, row.yr, row.site_code)).score
        n_above = (scores > row.score_cutoff).sum()
        n_tied = (scores == row.score_cutoff).sum()
        assert (row.n, row.n_above, row.n_tied) == (
            len(scores),
            n_above,
            n_tied,
        ) and n_tied
        assert n_above <= 0.051 * row.n + 1 and n_above + n_tied >= 0.049 * row.n - 1


def test_confidence_intervals_match_row_level_bootstrap(result, query):
    groups = query(SCORES_SQL).query("resigned in (0, 1)").groupby(["scorer", "yr"])
    intervals = result("fbeta_confidence_interval")
    rng = np.random.default_rng(0)
    assert len(intervals) == len(groups)
    for row in intervals.itertuples():
        group = groups.get_group((row.scorer, row.yr))
        y_true = group.resigned.to_numpy() == 1
        y_pred = group.score.to_numpy() >= 0.5
        idx = np.vstack(
            [np.arange(len(group)), rng.integers(len(group), size=(4000, len(group)))]
        )
        denominator = 9 * y_true[idx].sum(1) + 4 * y_pred[idx].sum(1)
        point_estimate, *resampled = (
            13 * (y_true & y_pred)[idx].sum(1) / np.maximum(denominator, 1)
        )
        assert (row.n, row.fbeta) == (len(group), pytest.approx(point_estimate))
        assert 0 <= row.fbeta_low <= row.fbeta_high <= 1
        if (y_true & y_pred).sum() >= 10:
            low, high = np.quantile(resampled, [0.025, 0.975])
            expected_bounds = pytest.approx((low, high), abs=0.05 * (high - low))
            assert (row.fbeta_low, row.fbeta_high) == expected_bounds


def test_confidence_intervals_are_deterministic(spark, data_dir, result):
    rerun = fbeta_confidence_interval(spark, data_dir).toArrow().to_pandas()
    assert len(rerun.merge(result("fbeta_confidence_interval"))) == len(rerun)


def test_odds_ratios_match_newtons_method(result, panel):
    change_cols = ["perf_change_1", "leave_rate_change"]
    features = ["tenure_years", "overtime_hours", "commute_km", *change_cols]
    labelled = panel[panel.resigned.isin([0, 1])]
    x = np.column_stack([z_scores(labelled[features]), np.ones(len(labelled))])
    ridge = np.diag([0.001] * 5 + [0])
    weights = np.zeros(6)
    for _ in range(25):
        probs = 1 / (1 + np.exp(-x @ weights))
        gradient = (
            x.T @ (probs - labelled.resigned.to_numpy()) / len(x) + ridge @ weights
        )
        weights -= np.linalg.solve(
            (x.T * probs * (1 - probs)) @ x / len(x) + ridge, gradient
        )
    actual = result("logistic_factor_odds").set_index("term").odds_ratio.to_dict()
    assert actual == pytest.approx(
        dict(zip([*features, "intercept"], np.exp(weights))), rel=2e-7
    )


def test_odds_ratios_are_empty_for_single_class(spark):
    negatives_df = make_df(
        spark, "hours double, resigned int", [(1.0, 0), (2.0, 0), (3.0, None)]
    )
    assert odds_ratios(negatives_df, ["hours"]).isEmpty()


def test_site_department_effects_match_ridge_solution(result, panel):
    expected = ridge_rates(panel[panel.resigned.isin([0, 1])])
    assert rates_by_category(result("site_department_effects")) == pytest.approx(
        expected, abs=1e-9
    )


@pytest.mark.parametrize("departments", [1, 4_200], ids=["one category", "thousands"])
def test_additive_effects_match_ridge_solution_at_low_and_high_cardinality(
    spark, departments
):
    rng = np.random.default_rng(1)
    codes = np.concatenate([np.arange(departments), np.zeros(2_000, int)])
    pdf = pd.DataFrame(
        {"site_code": (codes % 7).astype(str), "department": codes.astype(str)}
    )
    pdf["resigned"] = rng.binomial(1, 0.05 + codes % 7 / 20)
    df = make_df(
        spark, "site_code string, department string, resigned int", pdf.values.tolist()
    )
    effects = additive_effects(df, ["site_code", "department"]).toArrow().to_pandas()
    assert rates_by_category(effects) == pytest.approx(ridge_rates(pdf), abs=1e-6)


def test_additive_effects_converge_on_edge_case_categories(spark, awkward_dir):
    panel_df = read_labelled_panel(spark, awkward_dir, "site_code", "department")
    effects_df = additive_effects(panel_df, ["site_code", "department"])
    expected = ridge_rates(panel_df.toArrow().to_pandas())
    assert rates_by_category(effects_df.toArrow().to_pandas()) == pytest.approx(
        expected, abs=1e-7
    )


def test_leaver_profiles_are_compact_clusters_ordered_by_size(result, panel):
    leavers = panel[panel.resigned == 1].merge(result("leaver_profiles"), how="outer")
    z = leavers[["z_perf", "z_leave", "z_tenure", "z_overtime"]]
    features = ["perf_change_1", "leave_rate_change", "tenure_years", "overtime_hours"]
    np.testing.assert_allclose(z, z_scores(leavers[features]), atol=1e-9)

    cluster_sizes = leavers.groupby("profile").size()
    assert (
        list(cluster_sizes.index) == [1, 2, 3, 4]
        and cluster_sizes.is_monotonic_decreasing
    )
    centroids = z.groupby(leavers.profile).mean().to_numpy()
    sq_distances = ((z.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assignments = leavers.profile.to_numpy() - 1
    assert (sq_distances.argmin(axis=1) == assignments).mean() >= 0.95
    assert (
        sq_distances[np.arange(len(z)), assignments].sum()
        <= 0.7 * (z.to_numpy() ** 2).sum()
    )
