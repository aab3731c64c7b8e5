"""Test the modelling jobs' accuracy on held-out years of the sample and synthetic datasets."""

import inspect
import math

import pandas as pd
import pytest

from staycast.jobs import discover_jobs
from staycast.models.features import CORE, EXTENDED
from staycast.models.registry import ModelRegistry
from staycast.models.risk_model import RiskModel
from staycast.sources.schemas import TABLE_SCHEMAS
from staycast.sources.versions import current_version
from staycast.sources.yearly_table import YearlyTable
from tests.planted import make_synthetic_tables
from tests.support import SQL_FILES, add_rows, f15, roc_auc, run_sql, run_in_parallel

MODEL_JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if ".modelling." in job.__module__
    or name in ("retention_action_uplift", "stream_score_staff")
    if name not in ("score_with_saved_model", "score_raw_records")
}


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    return add_rows(tmp_path_factory.mktemp("planted"), **make_synthetic_tables())


@pytest.fixture(scope="module", params=["sample_dir", "planted_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def outputs(data_dir, tmp_path_factory):
    return tmp_path_factory.mktemp("models")


@pytest.fixture(scope="module")
def result(spark, data_dir, outputs):
    def run_job(name):
        job = MODEL_JOBS[name]
        has_output = "output" in inspect.signature(job).parameters
        return (
            job(spark, data_dir, *[f"{outputs}/{name}"] * has_output)
            .toArrow()
            .to_pandas()
        )

    futures = run_in_parallel(
        {name: lambda name=name: run_job(name) for name in MODEL_JOBS}
    )
    return lambda name: futures[name].result()


@pytest.fixture(scope="module")
def stored(spark, outputs, result):
    return (
        lambda name, table: current_version(spark, f"{outputs}/{name}")
        .read(table)
        .collect()
    )


@pytest.fixture(scope="module")
def panel(data_dir):
    return run_sql(SQL_FILES["build_feature_table"].read_text(), data_dir).to_pandas()


@pytest.fixture(scope="module")
def labelled(panel):
    return panel[panel.resigned.isin([0, 1])]


@pytest.fixture(scope="module")
def staff(panel, data_dir):
    """Return current employees, labelled using exit notices that no job reads."""
    sql = "FROM exit_notices WHERE exit_type = 'resignation' AND year(exit_date) = 2026"
    resigned_ids = run_sql(sql, data_dir).to_pandas().employee_id
    current = panel[panel.yr == 2025]
    return current.assign(resigned=current.employee_id.isin(resigned_ids).astype(int))


def assert_valid_predictions(df):
    bucket = (df.score * 1000).map(math.floor)
    valid = df[df.yr == 2023].dropna()
    test = df[df.yr == 2024].dropna()
    candidates = bucket[valid.index]
    _, best_cutoff = max(
        (f15(valid.resigned, candidates >= c), c) for c in set(candidates)
    )
    assert set(df.cutoff) == {best_cutoff} and df.score.between(0, 1).all()
    assert (df.prediction == (bucket >= best_cutoff)).all()
    assert roc_auc(test.resigned, test.score) > 0.72
    assert f15(test.resigned, test.prediction) > 1.3 * f15(test.resigned, True)


def assert_valid_metrics(row, df, period="test"):
    assert (row[f"{period}_rows"], row[f"{period}_leavers"]) == (
        len(df),
        df.resigned.sum(),
    )
    assert row.tp + row.fn == df.resigned.sum()
    assert row.fbeta == pytest.approx(
        13 * row.tp / (13 * row.tp + 9 * row.fn + 4 * row.fp)
    )
    assert row.fbeta > f15(df.resigned, True)


def keys(df):
    return sorted(zip(df.employee_id, df.yr))


def test_end_to_end_job_produces_valid_predictions_from_raw_records(
    result, stored, data_dir
):
    name = "predict_resignations_end_to_end"
    df = result(name)
    cleaned = run_sql(SQL_FILES["clean_panel"].read_text(), data_dir).to_pandas()
    assert keys(df) == keys(cleaned[cleaned.yr > 2022])
    assert_valid_predictions(df)
    test = df[df.yr == 2024].dropna()
    assert stored(name, "metrics")[0].fbeta == pytest.approx(
        f15(test.resigned, test.prediction)
    )
    assert stored(name, "quarantine")


def test_raw_records_are_scored_by_the_saved_model(result, stored, data_dir):
    df = result("score_messy_records")
    expected = result("predict_resignations_end_to_end")
    extracts = df[df.source == "extract"]
    branches = df[df.source == "branch"]
    assert len(extracts) == len(expected) == len(extracts.merge(expected))
    lines = run_sql(SQL_FILES["load_panel_files"].read_text(), data_dir).to_pandas()
    valid_lines = lines[(lines.status == "ok") & (lines.yr > 2022)].sort_values(
        "line_id"
    )
    latest = valid_lines.drop_duplicates(["employee_id", "yr"], keep="last")
    assert 0 < len(branches) == len(latest) == len(branches.merge(latest))
    assert df.cutoff.nunique() == 1 and df.score.between(0, 1).all()
    assert len(stored("score_messy_records/scoring", "refused_lines")) == sum(
        lines.status != "ok"
    )
    quarantined = stored("score_messy_records/scoring", "quarantine")[0]
    assert {*quarantined.asDict()} == {*TABLE_SCHEMAS["staff_extracts"].names, "fault"}


def test_final_model_selects_cutoff_from_all_out_of_fold_scores(
    result, stored, labelled, staff
):
    df = result("train_final_model")
    held_out = df[df.row_role == "held_out"]
    current = df[df.row_role == "current"]
    assert (
        len(held_out)
        == len(labelled)
        == len(held_out.merge(result("cross_validated_scores")))
    )
    assert keys(current) == keys(staff) and set(df.train_rows) == {len(labelled)}
    bucket = (df.score * 1000).map(math.floor)
    candidates = bucket[held_out.index]
    best_fbeta, cutoff = max(
        (f15(held_out.resigned, candidates >= c), c) for c in set(candidates)
    )
    assert set(df.cutoff) == {cutoff} and (df.prediction == (bucket >= cutoff)).all()
    assert stored("train_final_model", "metrics")[0].fbeta == pytest.approx(best_fbeta)
    scored_staff = staff.merge(current.drop(columns="resigned"))
    assert roc_auc(scored_staff.resigned, scored_staff.score) > 0.72


def test_early_stopping_selects_tree_count_with_lowest_loss(
    spark, outputs, result, labelled
):
    curve = result("choose_tree_count")
    train = labelled[labelled.yr <= 2022]
    assert list(curve.n_trees) == list(range(1, len(curve) + 1))
    assert {*zip(curve.fit_rows, curve.stop_rows)} == {
        (sum(train.fold != 0), sum(train.fold == 0))
    }
    *earlier, last = curve.stop_loss
    assert earlier == sorted(earlier, reverse=True) and last > 0.999 * min(earlier)
    assert list(curve.index[curve.is_chosen]) == [curve.stop_loss.idxmin()]
    assert curve.stop_loss.min() < 0.65
    version = current_version(spark, f"{outputs}/choose_tree_count")
    saved_model = RiskModel.load(spark, version.path("model"))
    assert saved_model.classifier.stages[-1].getNumTrees == curve.stop_loss.idxmin() + 1


def test_full_model_produces_valid_predictions_without_dropping_rows(result, labelled):
    df = result("train_attrition_model")
    assert keys(df) == keys(labelled[labelled.yr.isin([2023, 2024])])
    assert_valid_predictions(df)


@pytest.mark.parametrize(
    "job",
    [
        "score_current_staff",
        "predict_resignation",
        "stream_score_staff",
        "publish_model_scores",
    ],
)
def test_current_staff_who_later_resign_score_higher(result, staff, job):
    scores = result(job).query("yr == 2025").drop(columns="resigned", errors="ignore")
    assert keys(scores) == keys(staff)
    scored_staff = staff.merge(scores)
    assert roc_auc(scored_staff.resigned, scored_staff.score) > 0.72


def test_current_scores_are_partitioned_by_year_and_site(spark, outputs, result):
    table = YearlyTable(spark, f"{outputs}/score_current_staff/scores")
    assert table.read().count() == len(result("score_current_staff"))
    assert list(outputs.glob("score_current_staff/scores/*/rows/yr=2025/site=007"))


def test_model_version_with_higher_fbeta_is_active(spark, outputs, result, labelled):
    df = result("retrain_and_promote").set_index("model_name")
    for name, last_year in {"champion": 2021, "challenger": 2022}.items():
        assert df.train_rows[name] == (labelled.yr <= last_year).sum()
        assert_valid_metrics(df.loc[name], labelled[labelled.yr == 2024])
    assert list(df.index[df.is_active]) == [df.fbeta.idxmax()]
    registry = ModelRegistry(spark, f"{outputs}/retrain_and_promote")
    assert len(registry.versions()) == 2
    assert (
        registry.versions()[registry.active_version()]["model_name"]
        == df.fbeta.idxmax()
    )


def test_model_auc_beats_external_scorers_with_enough_positives(
    result, data_dir, sample_dir
):
    df = result("compare_model_with_scorers")
    auc_by_scorer = df[df.leavers >= 30].pivot(
        index="scorer", columns="side", values="roc_auc"
    )
    assert (df.groupby("scorer").n.nunique() == 1).all()
    assert len(auc_by_scorer) > 0 or data_dir != sample_dir
    assert all(auc.model > auc.outside for auc in auc_by_scorer.itertuples())


def test_training_loss_decreases_monotonically(result):
    curve = result("train_classifier")
    assert (
        list(curve.n_trees) == list(range(1, 21))
        and curve.train_loss.is_monotonic_decreasing
    )
    assert curve.valid_loss.min() < curve.valid_loss[0]


def test_tuning_saves_model_with_best_hyperparameters(spark, outputs, result, labelled):
    df = result("tune_classifier")
    assert list(zip(df.max_depth, df.n_trees)) == [(3, 20), (3, 40), (5, 20), (5, 40)]
    for _, row in df.iterrows():
        assert_valid_metrics(row, labelled[labelled.yr == 2023], "valid")
    assert list(df.index[df.is_best]) == [df.fbeta.idxmax()]
    best = df[df.is_best].iloc[0]
    version = current_version(spark, f"{outputs}/tune_classifier")
    saved_model = RiskModel.load(spark, version.path("model"))
    assert (saved_model.learner.max_depth, saved_model.cutoff) == (
        best.max_depth,
        best.cutoff,
    )
    assert saved_model.classifier.stages[-1].getNumTrees == best.n_trees


def test_cross_validation_scores_every_labelled_row_once(result, stored, labelled):
    df = result("cross_validated_scores")
    assert keys(df) == keys(labelled) == keys(df.merge(labelled))
    assert roc_auc(df.resigned, df.score) > 0.72
    expected = {
        fold: f15(group.resigned, group.score >= 0.5)
        for fold, group in df.groupby("fold")
    }
    actual = {
        row.fold: row.fbeta for row in stored("cross_validated_scores", "metrics")
    }
    assert actual == pytest.approx(expected)


def test_backtest_trains_only_on_prior_years(result, labelled):
    df = result("rolling_year_backtest")
    assert list(df.test_yr) == [2022, 2023, 2024]
    for _, row in df.iterrows():
        test = labelled[labelled.yr == row.test_yr]
        assert row.train_rows == (labelled.yr <= row.test_yr - 2).sum()
        assert row.flag_all_fbeta == pytest.approx(f15(test.resigned, True))
        assert_valid_metrics(row, test)


def test_encoding_and_change_features_each_improve_auc(result):
    auc = result("feature_ablation").set_index("variant").roc_auc
    assert (
        auc["levels"] < min(auc["encodings"], auc["changes"]) and auc.idxmax() == "full"
    )


def test_model_families_produce_valid_and_distinct_predictions(result, stored):
    df = result("compare_model_families")
    for _, predictions in df.groupby("model_name"):
        assert_valid_predictions(predictions)
    assert df.groupby("model_name").score.sum().nunique() == 4
    assert len(stored("compare_model_families", "metrics")) == 4


def test_candidate_features_are_evaluated_on_same_rows_as_core_model(result, labelled):
    df = result("candidate_feature_trial").set_index("variant")
    baseline = result("feature_ablation").set_index("variant").loc["full"]
    assert set(df.index) == {"core", "trend", "career", "peers", "team"}
    assert list(df.loc["core"]) == pytest.approx(list(baseline))
    for _, row in df.iterrows():
        assert_valid_metrics(row, labelled[labelled.yr == 2024])
    # A feature with target leakage would push AUC far above the core model's.
    assert (
        df.roc_auc.nunique() > 1 and (df.roc_auc - baseline.roc_auc).abs().max() < 0.05
    )


def test_noise_label_auc_is_at_chance_level(result, panel):
    df = result("noise_label_control")
    assert keys(df) == keys(panel[panel.yr > 2022]) and df.score.nunique() > 1
    positives = df.noise_label.sum()
    std_error = math.sqrt((len(df) + 1) / (12 * positives * (len(df) - positives)))
    assert roc_auc(df.noise_label, df.score) == pytest.approx(0.5, abs=3 * std_error)


@pytest.mark.parametrize(
    ("job", "features"), [("key_factor_report", CORE), ("feature_importance", EXTENDED)]
)
def test_feature_importances_are_normalised_and_ranked(result, labelled, job, features):
    df = result(job).sort_values("factor_rank").set_index("feature")
    assert set(df.index) == set(features.names)
    assert set(df.train_rows) == {(labelled.yr <= 2022).sum()}
    assert (
        df.importance.sum() == pytest.approx(1)
        and df.importance.is_monotonic_decreasing
    )
    known_drivers = [
        "site_code_te",
        "department_te",
        "perf_change_1",
        "leave_rate_change",
    ]
    assert (df.importance[known_drivers] > 0.02).all()


def test_key_factor_report_is_saved(result, stored):
    report = sorted(
        stored("key_factor_report", "report"), key=lambda row: row.factor_rank
    )
    assert [row.feature for row in report] == list(result("key_factor_report").feature)


def test_permuting_known_drivers_reduces_auc(result, labelled):
    df = result("permutation_importance").set_index("feature")
    baseline = result("feature_ablation").set_index("variant").loc["full"]
    assert set(df.test_rows) == {(labelled.yr == 2024).sum()}
    assert list(df.base_auc) == pytest.approx([baseline.roc_auc] * 7)
    assert list(df.base_fbeta) == pytest.approx([baseline.fbeta] * 7)
    assert (
        df.auc_drop[["site_code_te", "perf_change_1", "leave_rate_change"]] > 0
    ).all()


def test_risk_increases_with_falling_rating_and_rising_leave_rate(result, staff):
    df = result("partial_dependence")
    risk = df.set_index(["feature", "set_value"]).mean_score
    assert len(df) == 10 and set(df.n) == {len(staff)}
    assert risk["perf_change_1", -1] > risk["perf_change_1", 0]
    assert risk["leave_rate_change", 0.06] > risk["leave_rate_change", 0]


def test_large_rating_drop_is_top_risk_reason(result, staff):
    df = result("employee_risk_reasons").sort_values(
        ["employee_id", "neutral_score", "feature"]
    )
    assert list(df.reason_rank) == list(range(1, 8)) * len(staff)
    scores = pd.concat([df, result("score_current_staff")]).groupby("employee_id").score
    assert (scores.nunique() == 1).all()
    rating_drops = df[
        df.employee_id.isin(staff.employee_id[staff.perf_change_1 < -0.75])
    ]
    assert (
        rating_drops.feature[rating_drops.reason_rank == 1].mode()[0] == "perf_change_1"
    )


def test_every_current_employee_gets_a_recommendation(result, staff, labelled):
    df = result("retention_action_uplift")
    assert keys(df) == keys(staff)
    assert (
        (df.uplift > 0) == (df.best_action != "none")
    ).all() and df.uplift.min() >= 0
    assert df.chance_without.mean() == pytest.approx(labelled.resigned.mean(), abs=0.03)
