"""Read job inputs, deduplicating each feed to the latest version of each record."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from staycast.functions.scoring import is_labelled, is_valid_score
from staycast.models.features import CORE, FeatureSet
from staycast.operators.changes import drop_tombstones
from staycast.operators.history import HISTORY_YEARS, history_features
from staycast.operators.leave import SHEET_KEY, SHEET_VALUES, has_valid_days
from staycast.operators.relational import (
    repartition_unless_skewed,
    latest_per_key,
    null_safe_join,
    union_all,
)
from staycast.settings import HISTORY_INPUTS, LABEL, PANEL_KEY, Split
from staycast.sources.files import SharedPath
from staycast.sources.schemas import TABLE_SCHEMAS
from staycast.sources.scratch import materialize
from staycast.sources.snapshots import fingerprint, read_snapshot
from staycast.sources.tables import read_table, require_columns, table_path
from staycast.sources.versions import current_version
from staycast.sources.yearly_table import YearlyTable

SCORE_KEY = ("scorer", *PANEL_KEY)
SCORER_YEAR = ("scorer", "yr")

# Spark config key for the output path of `publish_model_scores`. Adds the model as a scorer.
MODEL_SCORES_SETTING = "spark.staycast.modelScores"

# Spark config key for the output path of a job that writes a `panel`, such as `clean_panel` or
# `merge_panel_changes`. When set, jobs read that panel instead of the personnel system's.
STORED_PANEL_SETTING = "spark.staycast.panel"

# Deduplication key and version column for each versioned feed.
FEEDS = {
    "staff_years": (PANEL_KEY, "seq"),
    "outside_scores": (SCORE_KEY, "score_id"),
    "timesheets": (SHEET_KEY, "sheet_id"),
}


def latest_panel_year(spark: SparkSession, data_dir: str) -> int | None:
    """Return the panel's maximum `yr` as a scalar that later scans can filter on."""
    years = _read_stored_panel(spark, ["yr"])
    if years is None:
        years = read_table(spark, data_dir, "staff_years", ["yr"])
    return years.agg(F.max("yr")).first()[0]


def panel_fingerprint(spark: SparkSession, data_dir: str) -> int | None:
    """Return a fingerprint that changes whenever the source files of `read_panel` change."""
    panel_dir = spark.conf.get(STORED_PANEL_SETTING, None)
    return fingerprint(spark, panel_dir or table_path(data_dir, "staff_years"))


def latest_scored_year(spark: SparkSession, data_dir: str) -> int | None:
    """Return the maximum `yr` across all scores, including invalid ones, as a scalar."""
    years = _read_all_scores(spark, data_dir, ["yr"], read_table)
    return years.agg(F.max("yr")).first()[0]


def read_current(
    spark: SparkSession,
    data_dir: str,
    feed: str,
    columns: Sequence[str],
    only: DataFrame | None = None,
    where: Column | None = None,
    by_employee: bool = False,
) -> DataFrame:
    """Read the key and `columns` of each record's latest version.

    `only` restricts the result to the employees it contains, and `where` is a predicate on the key.
    Set `by_employee` if the next step processes each employee's history, so it can reuse the
    shuffle and sort from deduplication.
    """
    key, version_col = FEEDS[feed]
    select_cols = list(dict.fromkeys([*key, *columns]))
    snapshot = _read_stored_panel(spark, select_cols) if feed == "staff_years" else None
    if snapshot is None:
        snapshot = read_snapshot(spark, feed, table_path(data_dir, feed))
    df = (
        read_table(spark, data_dir, feed, [*select_cols, version_col])
        if snapshot is None
        else snapshot
    )
    if only is not None:
        df = null_safe_join(
            df, only.select("employee_id"), ["employee_id"], "left_semi"
        )
    if where is not None:
        df = df.filter(where)
    if snapshot is None:
        df = latest_per_key(
            repartition_unless_skewed(df, "employee_id") if by_employee else df,
            key,
            [version_col],
        )
    return df.select(*select_cols)


def read_panel(
    spark: SparkSession, data_dir: str, *columns: str, only: DataFrame | None = None
) -> DataFrame:
    """Read the personnel panel with `columns`, keeping the latest row per employee and year."""
    return read_current(spark, data_dir, "staff_years", columns, only)


def read_labelled_panel(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the labelled panel rows, with `columns` and the label."""
    return read_panel(spark, data_dir, *columns, LABEL).filter(is_labelled())


def read_timelines(
    spark: SparkSession, data_dir: str, *columns: str, years: Column | None = None
) -> DataFrame:
    """Read the panel for per-employee window functions, optionally filtered by `years`."""
    return read_current(
        spark, data_dir, "staff_years", columns, where=years, by_employee=True
    )


def read_history(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the panel with `columns`, the leave rate, and the rating and leave change features."""
    return history_features(read_timelines(spark, data_dir, *HISTORY_INPUTS, *columns))


def read_features(
    spark: SparkSession,
    data_dir: str,
    *columns: str,
    features: FeatureSet = CORE,
    first_year: int | None = None,
    last_year: int | None = None,
) -> DataFrame:
    """Read panel rows from `first_year` to `last_year`, with `columns` and the feature inputs.

    Only those years and their lookback window are scanned.
    """
    select_cols = list(dict.fromkeys([*features.columns, *columns]))
    panel_cols = [
        name for name in select_cols if name in TABLE_SCHEMAS["staff_years"].names
    ]
    year_filter = lit(True) if last_year is None else col("yr") <= last_year
    if first_year is not None:
        year_filter &= col("yr") >= first_year - HISTORY_YEARS
    df = history_features(
        read_timelines(spark, data_dir, *HISTORY_INPUTS, *panel_cols, years=year_filter)
    )
    if first_year is not None:
        df = df.filter(col("yr") >= first_year)
    return with_employee_attributes(df, data_dir, select_cols).select(
        *PANEL_KEY, *select_cols
    )


def with_employee_attributes(
    rows: DataFrame, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Left join any of `columns` found in the `employees` table. Unmatched employees get nulls."""
    attribute_cols = [
        name for name in columns if name in TABLE_SCHEMAS["employees"].names
    ]
    if not attribute_cols:
        return rows
    employees = read_table(
        rows.sparkSession, data_dir, "employees", ["employee_id", *attribute_cols]
    )
    return rows.join(employees, "employee_id", "left")


def read_training_rows(
    spark: SparkSession,
    data_dir: str,
    last_year: int | None = None,
    features: FeatureSet = CORE,
) -> DataFrame:
    """Read labelled feature rows through `last_year`, materialized for iterative training."""
    df = read_features(spark, data_dir, LABEL, features=features, last_year=last_year)
    return materialize(df.filter(is_labelled()))


def read_test_rows(
    spark: SparkSession, data_dir: str, split: Split, features: FeatureSet = CORE
) -> DataFrame:
    """Read labelled feature rows for the test years only, to evaluate a saved model."""
    year_range = {"first_year": split.valid_end + 1, "last_year": split.test_end}
    df = read_features(spark, data_dir, LABEL, features=features, **year_range)
    return materialize(df.filter(is_labelled()))


def read_current_features(
    spark: SparkSession, data_dir: str, *columns: str, features: FeatureSet = CORE
) -> DataFrame:
    """Read feature rows for current employees, defined as those in the panel's latest year."""
    year = latest_panel_year(spark, data_dir)
    return read_features(spark, data_dir, *columns, features=features, first_year=year)


def read_scores(
    spark: SparkSession, data_dir: str, *columns: str, by_employee: bool = False
) -> DataFrame:
    """Read the latest score per scorer, employee and year, then drop invalid scores.

    If the latest score is invalid, there is no fallback to an earlier one.
    """
    select_cols = list(dict.fromkeys([*SCORE_KEY, *columns, "score"]))
    read = partial(read_current, by_employee=by_employee)
    return _read_all_scores(spark, data_dir, select_cols, read).filter(is_valid_score())


def read_labelled_scores(
    spark: SparkSession, data_dir: str, *columns: str, by_employee: bool = False
) -> DataFrame:
    """Read the valid, labelled scores, with `columns` and the label."""
    scores = read_scores(spark, data_dir, *columns, LABEL, by_employee=by_employee)
    return scores.filter(is_labelled())


def read_current_scores(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the valid scores for the latest scored year across all scorers."""
    year = latest_scored_year(spark, data_dir)
    return read_scores(spark, data_dir, *columns).filter(col("yr") == year)


def read_timesheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest timesheet per employee and month, omitting the month if it is invalid."""
    has_id = isnotnull("employee_id")
    df = read_current(
        spark, data_dir, "timesheets", SHEET_VALUES, where=has_id, by_employee=True
    )
    return df.filter(has_valid_days(df))


def _read_stored_panel(spark: SparkSession, columns: Sequence[str]) -> DataFrame | None:
    """Read `columns` for each non-deleted key in the configured panel, or return None if unset."""
    panel_dir = spark.conf.get(STORED_PANEL_SETTING, None)
    if not panel_dir:
        return None
    table = YearlyTable(spark, f"{panel_dir}/panel")
    metadata = table.notes()
    df = table.read() if metadata else current_version(spark, panel_dir).read("panel")
    if "versioned_by" in metadata:
        df = latest_per_key(df, PANEL_KEY, metadata["versioned_by"])
    if "op" in df.columns:
        df = drop_tombstones(df)
    require_columns(df.columns, columns, f"the panel in {panel_dir}")
    return df.select(*columns)


def _read_all_scores(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str],
    read: Callable[[SparkSession, str, str, Sequence[str]], DataFrame],
) -> DataFrame:
    """Load external scores with `read` and union them with the model's scores, if configured.

    Model scores override an external scorer of the same name and make the external feed optional.
    """
    scores_dir = spark.conf.get(MODEL_SCORES_SETTING, None)
    if not scores_dir:
        return read(spark, data_dir, "outside_scores", columns)
    version = current_version(spark, scores_dir)
    sources = [version.read("scores")]
    if SharedPath(spark, table_path(data_dir, "outside_scores")).exists():
        external_df = read(
            spark, data_dir, "outside_scores", list(dict.fromkeys(["scorer", *columns]))
        )
        sources.append(external_df.filter(col("scorer") != version.notes["scorer"]))
    return union_all(df.select(*columns) for df in sources)
