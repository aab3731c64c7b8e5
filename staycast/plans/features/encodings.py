"""Target-encode sites and departments using their resignation rates."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, desc, explode, lit, try_divide, when

from staycast.functions.hashing import fold_of
from staycast.functions.scoring import label_counts
from staycast.operators import encoding
from staycast.operators.metrics import best_threshold, threshold_sweep
from staycast.operators.relational import (
    distinct_years,
    flag_first_row,
    stack_categories,
    union_all,
)
from staycast.plans.inputs import read_labelled_panel, read_panel
from staycast.session import map_concurrently
from staycast.settings import CATEGORIES, LABEL, PANEL_KEY, SMOOTHING, Split
from staycast.sources.scratch import materialize, output_folder
from staycast.sources.versions import current_version, has_version, publish_table

_ENCODED_COLUMNS = tuple(f"{name}_te" for name in CATEGORIES)


def target_encode(
    spark: SparkSession,
    data_dir: str,
    split: Split = Split(),
    smoothing: float = SMOOTHING,
) -> DataFrame:
    """Target-encode site and department for holdout rows, using rates from the training years."""
    panel = read_panel(spark, data_dir, *CATEGORIES, LABEL)
    train = panel.filter(split.train)
    holdout = panel.filter(split.after_train)
    encoded = encoding.target_encode(train, holdout, CATEGORIES, smoothing=smoothing)
    return encoded.select(*PANEL_KEY, *_ENCODED_COLUMNS)


def target_encode_oof(
    spark: SparkSession,
    data_dir: str,
    split: Split = Split(),
    smoothing: float = SMOOTHING,
) -> DataFrame:
    """Encode training rows out of fold, with folds grouped by employee, to avoid target leakage."""
    train = read_labelled_panel(spark, data_dir, *CATEGORIES).filter(split.train)
    train_with_folds = train.withColumn("fold", fold_of())
    encoded = encoding.target_encode_oof(
        train_with_folds, CATEGORIES, smoothing=smoothing
    )
    return encoded.select(*PANEL_KEY, "fold", *_ENCODED_COLUMNS)


def target_encode_pairs(
    spark: SparkSession,
    data_dir: str,
    split: Split = Split(),
    smoothing: float = SMOOTHING,
) -> DataFrame:
    """Target-encode department-site pairs, shrinking rare pairs towards the department rate."""
    panel = read_panel(spark, data_dir, *CATEGORIES, LABEL)
    train = panel.filter(split.train)
    holdout = panel.filter(split.after_train)
    encoded = encoding.target_encode_hierarchical(
        train, holdout, "department", "site_code", smoothing
    )
    return encoded.select(*PANEL_KEY, "department_te", "pair_rows", "pair_te")


def target_encoding_table(
    spark: SparkSession,
    data_dir: str,
    split: Split = Split(),
    smoothing: float = SMOOTHING,
) -> DataFrame:
    """Return the raw rate, smoothed rate and holdout row count for each site and department."""
    panel = read_panel(spark, data_dir, *CATEGORIES, LABEL)
    training_label = when(split.train, col(LABEL))
    counts = materialize(
        stack_categories(panel, CATEGORIES, ["yr", LABEL])
        .groupBy("feature", "category")
        .agg(
            *label_counts(training_label),
            count_if(split.after_train).alias("later_rows"),
        )
    )
    raw_rate = try_divide("leavers", "n").alias("raw_rate")
    return encoding.with_encoded_rate(counts, smoothing).select(
        "feature", "category", "n", "leavers", raw_rate, "encoded", "later_rows"
    )


def backfill_yearly_encodings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    smoothing: float = SMOOTHING,
) -> DataFrame:
    """Backfill each year's target encodings using an expanding window of prior years only.

    Each year is committed independently to `<output>/<year>`. A restart skips committed years
    and recomputes the rest.
    """
    output = output_folder(spark, output)
    panel = materialize(
        read_panel(spark, data_dir, *CATEGORIES, LABEL), partition_by=["yr"]
    )
    rates = materialize(encoding.expanding_encodings(panel, CATEGORIES, smoothing))
    encoded = encoding.apply_expanding_encodings(panel, rates, CATEGORIES)
    encoded = encoded.select(*PANEL_KEY, "prior", *_ENCODED_COLUMNS)

    def backfill_year(year: int) -> DataFrame:
        year_dir = f"{output}/{year}"
        if has_version(spark, year_dir):
            return current_version(spark, year_dir).read("encodings")
        return publish_table(encoded.filter(col("yr") == year), year_dir, "encodings")

    yearly_encodings = map_concurrently(spark, backfill_year, distinct_years(rates))
    return union_all(yearly_encodings) if yearly_encodings else encoded


def tune_encoding_smoothing(
    spark: SparkSession,
    data_dir: str,
    split: Split = Split(),
    candidates: tuple[int, ...] = (1, 10, 100, 1000),
) -> DataFrame:
    """Tune smoothing on validation F-beta, scoring rows with the target encodings alone.

    All candidates share one aggregation of the training rows and one pass over the validation rows.
    Ties are broken in favour of stronger smoothing.
    """
    panel = read_labelled_panel(spark, data_dir, *CATEGORIES)
    encoder = encoding.TargetEncoder.fit(panel.filter(split.train), CATEGORIES)
    trials = panel.filter(split.valid).withColumn(
        "smoothing", explode(lit(list(candidates)))
    )
    scored = encoding.segment_scores(
        replace(encoder, smoothing=col("smoothing")), trials
    )
    results = best_threshold(
        threshold_sweep(scored, by=["smoothing"]), by=["smoothing"]
    )
    report = results.select("smoothing", "cutoff", "tp", "fp", "fn", "fbeta")
    return flag_first_row(report, [desc("fbeta"), desc("smoothing")], "is_best")
