"""Test model training, persistence and explanations on small and edge-case datasets."""

from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from staycast.functions.hashing import fold_of
from staycast.models.explain import (
    partial_dependence,
    risk_reasons,
    with_permuted_columns,
)
from staycast.models.features import (
    BACKGROUND,
    EXTENDED,
    SingleClassError,
    build_training_set,
)
from staycast.models.learners import BoostedTrees
from staycast.models.profiles import assign_profiles
from staycast.models.registry import ModelRegistry
from staycast.models.risk_model import IncompleteModelError, RiskModel, fit_with_cutoff
from staycast.models.uplift import recommend_treatments
from staycast.operators.relational import has_same_rows
from staycast.plans.ingest.loading import clean_panel
from staycast.plans.inputs import read_features, read_training_rows
from staycast.plans.modelling.experiments import cross_validated_scores
from staycast.plans.modelling.explanations import key_factor_report
from staycast.plans.modelling.training import (
    predict_resignations_end_to_end,
    retrain_and_promote,
    score_with_saved_model,
    train_attrition_model,
)
from staycast.settings import Split
from staycast.sources.tables import MissingColumnsError, read_table
from staycast.sources.versions import committed_versions
from staycast.sources.yearly_table import YearlyTable
from staycast.streaming.panel import stream_score_staff
from tests.support import (
    add_rows,
    assert_rows_equal,
    make_df,
    make_row_scorer,
    run_sql,
    stopped_before,
)

SMALL_BOOSTED_TREES = BoostedTrees(n_trees=3)


@pytest.fixture(scope="module")
def model(spark, awkward_dir):
    return fit_with_cutoff(
        read_training_rows(spark, awkward_dir), learner=SMALL_BOOSTED_TREES
    )


@pytest.fixture(scope="module")
def model_path(model, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("saved") / "model")
    model.save(path)
    return path


@pytest.fixture
def altered(spark, tmp_path):
    """Return a factory that copies the employees table and a transformed, repartitioned panel."""

    def copy_dataset(data_dir, transform):
        panel = transform(read_table(spark, data_dir, "staff_years"))
        panel.repartition(3).write.parquet(f"{tmp_path}/altered/staff_years.parquet")
        return add_rows(
            tmp_path / "altered", employees=run_sql("FROM employees", data_dir)
        )

    return copy_dataset


def flip_labels(condition):
    label = col("resigned")
    return lambda panel: panel.withColumn(
        "resigned", when(condition, 1 - label).otherwise(label)
    )


def test_reloaded_model_gives_identical_predictions(
    spark, awkward_dir, model, model_path
):
    df = read_features(spark, awkward_dir)
    loaded = RiskModel.load(spark, model_path)
    assert loaded.learner == SMALL_BOOSTED_TREES
    assert has_same_rows(loaded.predict(df), model.predict(df))
    assert loaded.predict(df).filter("score BETWEEN 0 AND 1").count() == df.count()


def test_higher_beta_lowers_cutoff(spark, awkward_dir, model):
    valid = read_training_rows(spark, awkward_dir).filter(Split().valid)
    precision_model, recall_model = (
        model.with_best_cutoff(valid, beta) for beta in (0.1, 100)
    )
    assert recall_model.cutoff < precision_model.cutoff
    assert recall_model.test(valid)["fbeta"] == pytest.approx(1, abs=0.01)


def test_flag_all_baseline_uses_model_beta(spark, awkward_dir, tmp_path):
    df = train_attrition_model(
        spark, awkward_dir, str(tmp_path), trees=SMALL_BOOSTED_TREES, beta=3.0
    )
    n, leavers = df.filter(Split().test).agg(count("*"), F.sum("resigned")).first()
    expected = pytest.approx(10 * leavers / (9 * leavers + n))
    (version,) = committed_versions(spark, str(tmp_path))
    assert version.read("metrics").first().flag_all_fbeta == expected
    test = read_training_rows(spark, awkward_dir, features=EXTENDED).filter(
        Split().test
    )
    assert (
        RiskModel.load(spark, version.path("model")).test(test)["flag_all_fbeta"]
        == expected
    )


def test_empty_validation_set_keeps_cutoff_and_logs_warning(
    spark, awkward_dir, model, caplog
):
    empty_df = read_training_rows(spark, awkward_dir, last_year=2000)
    assert model.with_best_cutoff(empty_df).cutoff == model.cutoff
    assert "no labelled validation rows" in caplog.text


def test_loading_partially_saved_model_raises(spark, model, tmp_path):
    with stopped_before("model.json"):
        model.save(f"{tmp_path}/model")
    with pytest.raises(IncompleteModelError, match="model.json"):
        RiskModel.load(spark, f"{tmp_path}/model")


def test_scoring_error_reports_missing_column(spark, awkward_dir, model_path, altered):
    missing_column_dir = altered(awkward_dir, lambda panel: panel.drop("perf_score"))
    with pytest.raises(MissingColumnsError, match="perf_score"):
        score_with_saved_model(spark, missing_column_dir, model_path)


def test_rescoring_overwrites_one_year_and_requires_no_labels(
    spark, awkward_dir, model_path, altered, tmp_path
):
    prior_year_dir = altered(
        awkward_dir, lambda panel: panel.filter("yr < 2025").drop("resigned")
    )
    runs = [
        score_with_saved_model(spark, data_dir, model_path, f"{tmp_path}/out")
        for data_dir in (prior_year_dir, awkward_dir, awkward_dir)
    ]
    stored = YearlyTable(spark, f"{tmp_path}/out/scores").read().drop("site")
    assert has_same_rows(stored, runs[0].union(runs[2]))


def test_scores_are_independent_of_future_labels_and_file_layout(
    spark, sample_dir, altered
):
    flipped_dir = altered(sample_dir, flip_labels(col("yr") > 2022))
    before, after = (
        train_attrition_model(spark, data_dir, trees=SMALL_BOOSTED_TREES).select(
            "employee_id", "yr", "score"
        )
        for data_dir in (sample_dir, flipped_dir)
    )
    assert has_same_rows(before, after)


def test_flipping_fold_labels_changes_scores_only_in_other_folds(
    spark, awkward_dir, altered
):
    flipped_dir = altered(awkward_dir, flip_labels(fold_of() == 1))
    before, after = (
        cross_validated_scores(spark, data_dir, trees=SMALL_BOOSTED_TREES).drop(
            "resigned"
        )
        for data_dir in (awkward_dir, flipped_dir)
    )
    assert has_same_rows(before.filter("fold = 1"), after.filter("fold = 1"))
    assert not has_same_rows(before, after)


def test_single_class_data_fails_training_and_has_zero_importances(
    spark, awkward_dir, altered
):
    single_class_dir = altered(
        awkward_dir, lambda panel: panel.withColumn("resigned", lit(0))
    )
    with pytest.raises(SingleClassError, match="0 leavers"):
        train_attrition_model(spark, single_class_dir)
    report = key_factor_report(spark, single_class_dir).orderBy("factor_rank").collect()
    assert [row.importance for row in report] == [0.0] * 7 and report[
        0
    ].feature == "department_te"


def test_restarted_run_on_edge_cases_commits_one_complete_version(
    spark, awkward_dir, tmp_path
):
    def run_job():
        return predict_resignations_end_to_end(
            spark, awkward_dir, str(tmp_path), trees=SMALL_BOOSTED_TREES
        )

    with stopped_before("_commit"):
        run_job()
    scored = run_job().filter("score BETWEEN 0 AND 1")
    assert scored.count() == clean_panel(spark, awkward_dir).filter("yr > 2022").count()
    (version,) = committed_versions(spark, str(tmp_path))
    assert set(version.schemas) == {"quarantine", "predictions", "metrics"}
    assert RiskModel.load(spark, version.path("model")).cutoff == scored.first().cutoff


def test_uncommitted_version_cannot_be_activated(spark, model, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    registry.activate(registry.register(model, {"fbeta": 0.4}))
    with stopped_before("v00000002/_commit"):
        registry.register(model, {"fbeta": 0.5})
    with pytest.raises(IncompleteModelError):
        registry.activate("v00000002")
    assert registry.versions() == {registry.active_version(): {"fbeta": 0.4}}
    assert RiskModel.load(spark, registry.active_path()).cutoff == model.cutoff


def test_challenger_is_not_promoted_on_tie(spark, awkward_dir, model_path):
    result = retrain_and_promote(
        spark, awkward_dir, trees=SMALL_BOOSTED_TREES, champion_path=model_path
    )
    champion, challenger = result.collect()
    assert champion.fbeta == challenger.fbeta
    assert champion.is_active and not challenger.is_active


def test_weaker_challenger_does_not_replace_active_model(spark, sample_dir, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    active = fit_with_cutoff(
        read_training_rows(spark, sample_dir), learner=BoostedTrees(n_trees=8)
    )
    registry.activate(registry.register(active, {}))
    stump = BoostedTrees(n_trees=1, max_depth=1)
    champion, _ = retrain_and_promote(
        spark, sample_dir, str(tmp_path), trees=stump
    ).collect()
    assert champion.is_active and champion.train_rows == active.train_rows
    assert RiskModel.load(spark, registry.active_path()).learner == active.learner


def test_streaming_scores_match_batch_with_background_features(
    spark, awkward_dir, tmp_path
):
    df = read_features(spark, awkward_dir, "resigned", features=EXTENDED)
    training_set = build_training_set(df.filter(Split().train), EXTENDED)
    model = RiskModel.fit_prepared(training_set, SMALL_BOOSTED_TREES, BACKGROUND.names)
    model.save(f"{tmp_path}/model")
    streamed = stream_score_staff(spark, awkward_dir, model_path=f"{tmp_path}/model")
    expected = model.score(df.filter(Split().after_train)).select(
        "employee_id", "yr", "score"
    )
    assert expected.select("score").distinct().count() > 1
    assert has_same_rows(streamed.select(*expected.columns), expected)


def test_split_rejects_overlapping_periods():
    with pytest.raises(ValueError, match="follow each other"):
        Split(2022, 2022, 2024)


def test_explanations_match_rescoring_with_one_feature_changed(
    spark, awkward_dir, model
):
    staff = read_features(spark, awkward_dir, first_year=2025)
    prepared = model.preprocessor.transform(staff).collect()
    score_row = make_row_scorer(model)

    def score(row, **overrides):
        return score_row(row.asDict() | overrides)

    expected_reasons = [
        (row.employee_id, name, score(row), score(row, **{name: mean}))
        for row in prepared
        for name, mean in model.preprocessor.means.items()
    ]
    assert any(actual != neutral for *_, actual, neutral in expected_reasons)
    assert_rows_equal(risk_reasons(model, staff).drop("reason_rank"), expected_reasons)

    grids = dict.fromkeys(model.inputs, (-9.0, 9.0))
    expected_dependence = [
        (
            name,
            step,
            value,
            len(prepared),
            fmean(score(row, **{name: value}) for row in prepared),
        )
        for name, grid in grids.items()
        for step, value in enumerate(grid, 1)
    ]
    assert_rows_equal(partial_dependence(model, staff, grids), expected_dependence)


def test_training_set_has_balanced_class_weights_and_no_nulls(spark, awkward_dir):
    df = read_training_rows(spark, awkward_dir, features=EXTENDED)
    weights = (
        build_training_set(df, EXTENDED).rows.dropna().groupBy("resigned").sum("weight")
    )
    assert_rows_equal(weights, [(label, df.count() / 2) for label in (0, 1)])


def test_permutation_uses_each_value_once_and_mixes_across_partitions(spark):
    n = 35_000
    df = spark.range(0, n, 1, 5).select(
        col("id").alias("employee_id"), lit(2024).alias("yr")
    )
    pairs = with_permuted_columns(df, ["employee_id"], n).select(
        "employee_id", col("shuffled.employee_id").alias("donor")
    )
    assert pairs.select("donor").distinct().count() == n
    assert abs(pairs.corr("employee_id", "donor")) < 0.03


@pytest.mark.parametrize(
    ("values", "groups"), [([], []), ([1], [1]), ([5, 0, 0], [2, 1, 1])]
)
def test_assign_profiles_handles_fewer_rows_than_clusters(spark, values, groups):
    df = make_df(spark, "z double", [(value,) for value in values])
    assert [row.profile for row in assign_profiles(df, ["z"]).collect()] == groups


def test_uplift_recovers_treatment_effect_despite_confounding_by_risk(spark):
    # Synthetic outcomes: a bonus multiplies resignation odds by 0.4; a stay talk has no effect.
    rng, n = np.random.default_rng(2), 30_000
    risk = rng.uniform(0.02, 0.7, n)
    draw = rng.random(n)
    treatment = np.where(
        draw < risk**2, "bonus", np.where(draw > 0.8, "stay_talk", "none")
    )
    odds = risk / (1 - risk) * np.where(treatment == "bonus", 0.4, 1)
    outcomes = zip(
        risk.tolist(), treatment.tolist(), rng.binomial(1, odds / (1 + odds)).tolist()
    )
    rare_cases = [(0.6, "mentoring", 0)] * 10
    history = make_df(
        spark, "score double, measure string, resigned int", [*outcomes, *rare_cases]
    )

    staff = make_df(
        spark, "employee_id bigint, yr bigint, score double", [(1, 2025, 0.5)]
    )
    (result,) = recommend_treatments(history, staff).collect()
    assert (
        result.best_action == "bonus"
        and result.past_cases == (treatment == "bonus").sum()
    )
    assert (result.chance_without, result.chance_with) == pytest.approx(
        (0.5, 0.4 / 1.4), abs=0.02
    )
