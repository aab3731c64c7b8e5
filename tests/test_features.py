"""Test cleaning, history features and target encoding on small, hand-verifiable datasets."""

import pytest
from pyspark.ml import feature as mllib
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from staycast.functions.hashing import fold_of
from staycast.operators import history, preparation
from staycast.operators.cleaning import clean_panel, rows_without_key
from staycast.operators.encoding import TargetEncoder, target_encode, target_encode_oof
from staycast.plans.features.training_table import build_feature_table
from staycast.plans.inputs import read_labelled_panel
from staycast.sources.schemas import PANEL_SCHEMA, select_fields
from staycast.sources.tables import MissingColumnsError
from tests.support import add_rows, assert_rows_equal, make_df, run_sql, to_tuples


@pytest.fixture
def careers(spark):
    """Employee histories: complete, missing year, null rating with zero scheduled days, one year."""
    return make_df(
        spark,
        "employee_id bigint, yr bigint, perf_score double, leave_days int, scheduled_days int",
        [
            (1, 2014, 3, 5, 250),
            (1, 2015, 4, 10, 250),
            (1, 2016, 2, 25, 250),
            (2, 2014, 5, 0, 250),
            (2, 2016, 3, 20, 200),
            (3, 2015, None, 0, 0),
            (3, 2016, 4, 5, 250),
            (4, 2016, 1, 2, 100),
        ],
    )


@pytest.fixture
def sites(spark):
    return make_df(
        spark,
        "employee_id bigint, site_code string, resigned int, fold int",
        [
            (1, "A", 1, 0),
            (2, "A", 0, 1),
            (3, "A", 1, 1),
            (4, "B", 0, 0),
            (5, "B", 0, 1),
            (6, "C", 1, 0),
            (7, None, 0, 0),
            (8, None, 0, 1),
        ],
    )


def collect_ordered_column(df, column):
    return [row[column] for row in df.orderBy(df.columns[:2]).collect()]


def test_lag_features_use_exact_year_offsets(careers):
    df = history.history_features(careers)
    assert collect_ordered_column(df, "perf_change_1") == [
        None,
        1,
        -2,
        None,
        None,
        None,
        None,
        None,
    ]
    assert collect_ordered_column(df, "perf_change_2") == [
        None,
        None,
        -1,
        None,
        -2,
        None,
        None,
        None,
    ]
    assert collect_ordered_column(df, "leave_rate") == [
        0.02,
        0.04,
        0.1,
        0,
        0.1,
        None,
        0.02,
        0.02,
    ]
    assert collect_ordered_column(df, "leave_rate_change") == pytest.approx(
        [None, 0.02, 0.06, *[None] * 5]
    )


def test_performance_slope_requires_two_ratings(careers):
    df = history.performance_trend(careers)
    assert collect_ordered_column(df, "perf_mean") == [3, 3.5, 3, 5, 4, None, 4, 1]
    assert collect_ordered_column(df, "perf_slope") == pytest.approx(
        [None, 1, -0.5, None, -1, *[None] * 3]
    )


def test_performance_change_supports_custom_key_and_period_columns(spark):
    df = make_df(
        spark, "who string, term int, mark int", [("a", 1, 5), ("a", 4, 9), ("b", 4, 1)]
    )
    actual_df = history.performance_change(df, "who", "term", "mark", lags=[3])
    assert collect_ordered_column(actual_df, "perf_change_3") == [None, 4, None]


def test_target_encoding_applies_smoothing_and_uses_prior_for_unseen_categories(
    spark, sites
):
    test_df = make_df(
        spark, "site_code string", [("A",), ("B",), ("C",), (None,), ("",), ("a",)]
    )
    expected = [("A", 11 / 20), ("B", 3 / 16), ("C", 7 / 12), (None, 3 / 16)]
    unseen = [("", 3 / 8), ("a", 3 / 8)]
    assert_rows_equal(
        target_encode(sites, test_df, ["site_code"], smoothing=2), expected + unseen
    )


def test_oof_encoding_excludes_held_out_fold_from_prior(sites):
    encoded_df = target_encode_oof(sites, ["site_code"], smoothing=2)
    expected = [3 / 8, 2 / 3, 2 / 3, 1 / 6, 1 / 3, 1 / 4, 1 / 6, 1 / 3]
    assert collect_ordered_column(encoded_df, "site_code_te") == pytest.approx(expected)


def test_target_encoding_matches_mllib(spark, sample_dir):
    df = read_labelled_panel(spark, sample_dir, "job_grade").dropna()
    mllib_encoder = mllib.TargetEncoder(
        inputCols=["job_grade"],
        outputCols=["theirs"],
        labelCol="resigned",
        smoothing=10.0,
    )
    encoded_df = mllib_encoder.fit(df).transform(target_encode(df, df, ["job_grade"]))
    assert (
        encoded_df.agg(F.max(F.abs(col("theirs") - col("job_grade_te")))).first()[0]
        < 1e-12
    )


def test_oof_encoding_does_not_leak_held_out_labels(spark, awkward_dir):
    df = read_labelled_panel(spark, awkward_dir, "department").withColumn(
        "fold", fold_of()
    )
    flipped_df = df.withColumn("resigned", expr("if(fold = 2, 1 - resigned, resigned)"))
    before_df, after_df = (
        target_encode_oof(input_df, ["department"]).filter("fold = 2").drop("resigned")
        for input_df in (df, flipped_df)
    )
    assert_rows_equal(after_df, to_tuples(before_df))


def test_target_encoder_save_load_round_trip(spark, sites, tmp_path):
    encoder = TargetEncoder.fit(sites, ["site_code"], fold="fold", smoothing=2)
    encoder.save(f"{tmp_path}/encodings")
    loaded = TargetEncoder.load(spark, f"{tmp_path}/encodings")
    fold = col("fold")
    assert_rows_equal(
        loaded.transform(sites, fold), to_tuples(encoder.transform(sites, fold))
    )


def test_feature_table_has_no_temporal_leakage(spark, awkward_dir, tmp_path):
    rows = run_sql("FROM staff_years WHERE yr < 2024", awkward_dir)
    pre_2024_dir = add_rows(tmp_path, staff_years=rows)
    actual_df = build_feature_table(spark, awkward_dir).filter("yr < 2024")
    assert_rows_equal(actual_df, to_tuples(build_feature_table(spark, pre_2024_dir)))


def test_cleans_dirty_records_and_imputes_missing_values(spark):
    # Synthetic data entry errors.
    raw_df = make_df(
        spark,
        "seq bigint, employee_id string, yr string, department string, perf_score string",
        [
            (1, "1", "2015", "研發", "3"),
            (2, " 01", "2015", " 研發\u3000", "4"),
            (3, "2", "2015", "", "n/a"),
            (4, "", "2015", "Sales", "5"),
            (5, "3", "2015", "Sales", "NaN"),
            (6, "4", "2015", "NaN", "2"),
        ],
    )
    schema = select_fields(PANEL_SCHEMA, raw_df.columns[1:])
    cleaned_df = clean_panel(raw_df, schema)
    assert_rows_equal(
        preparation.impute_missing(cleaned_df, cleaned_df, ["perf_score"]),
        [
            (1, 2015, 2, "研發", 4.0, 0),
            (2, 2015, 3, None, 3.0, 1),
            (3, 2015, 5, "Sales", 3.0, 1),
            (4, 2015, 6, "NaN", 2.0, 0),
        ],
    )
    rejected_row = (4, "", "2015", "Sales", "5", "unreadable employee_id")
    assert_rows_equal(rows_without_key(raw_df, schema), [rejected_row])
    with pytest.raises(MissingColumnsError, match="site_code"):
        clean_panel(raw_df)


def test_class_weights_are_balanced_and_equal_half_for_single_class(sites):
    weight_sums_df = preparation.class_weights(sites).groupBy("resigned").sum("weight")
    assert_rows_equal(weight_sums_df, [(0, 4.0), (1, 4.0)])
    negatives_df = preparation.class_weights(sites.filter("resigned = 0"))
    assert_rows_equal(negatives_df.select("weight"), [(0.5,)] * 5)
