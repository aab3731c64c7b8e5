"""Target encoding: replace a category with its smoothed resignation rate (Micci-Barreca, 2001).

Category codes are matched exactly, and null is treated as its own category. Rates are aggregated
first and joined back, so a large department never has to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from staycast.functions.scoring import is_labelled, label_counts
from staycast.operators.relational import null_safe_join, stack_categories
from staycast.settings import LABEL, SMOOTHING
from staycast.sources.files import SharedPath
from staycast.sources.scratch import materialize

# Constant column used to compute the overall totals as a single category.
_ALL = "_all"


def smoothed_rate(
    leavers: Column | str,
    n: Column | str,
    prior: Column,
    smoothing: Column | float = SMOOTHING,
) -> Column:
    """Shrink a rate towards `prior` with `smoothing` as the pseudo-count. Null counts are 0."""
    return coalesce(
        try_divide(zeroifnull(leavers) + smoothing * prior, zeroifnull(n) + smoothing),
        prior,
    )


def category_counts(
    df: DataFrame, cols: Sequence[str], label: str = LABEL, by: Sequence[str] = ()
) -> DataFrame:
    """Count labelled rows (`n`) and `leavers` per `feature` and `category` in a single pass."""
    stacked_df = stack_categories(df, cols, [label, *by])
    return stacked_df.groupBy("feature", "category", *by).agg(*label_counts(label))


def with_encoded_rate(counts_df: DataFrame, smoothing: float = SMOOTHING) -> DataFrame:
    """Add `encoded` to category counts, smoothing towards the overall rate."""
    prior = counts_df.agg(try_divide(F.sum("leavers"), F.sum("n"))).scalar()
    return counts_df.withColumn(
        "encoded", smoothed_rate("leavers", "n", prior, smoothing)
    )


class FoldSize(NamedTuple):
    fold: int
    n: int
    leavers: int


@dataclass(frozen=True)
class TargetEncoder:
    """Fitted target encoder with counts per category, also split by fold for out-of-fold use."""

    cols: Sequence[str]
    counts: DataFrame
    folds: Sequence[FoldSize]
    smoothing: Column | float = SMOOTHING

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        cols: Sequence[str],
        label: str = LABEL,
        fold: str | None = None,
        smoothing: float = SMOOTHING,
    ) -> TargetEncoder:
        """Fit the encoder on labelled rows. `fold` names a low-cardinality integer column."""
        fold_col = col(fold).cast("int") if fold else lit(0)
        labelled_df = train_df.filter(is_labelled(label)).withColumns(
            {"fold": fold_col, _ALL: lit(None)}
        )
        fold_counts = map_from_entries(
            collect_list(struct("fold", struct("n", "leavers")))
        )
        counts_df = materialize(
            category_counts(labelled_df, [_ALL, *cols], label, ["fold"])
            .groupBy("feature", "category")
            .agg(
                F.sum("n").alias("n"),
                F.sum("leavers").alias("leavers"),
                fold_counts.alias("folds"),
            )
        )
        fold_totals = (
            counts_df.filter(col("feature") == _ALL).select(explode("folds")).collect()
        )
        folds = sorted(FoldSize(fold_id, *size) for fold_id, size in fold_totals)
        return cls(
            tuple(cols), counts_df.filter(col("feature") != _ALL), folds, smoothing
        )

    @property
    def n(self) -> int:
        return sum(size.n for size in self.folds)

    @property
    def leavers(self) -> int:
        return sum(size.leavers for size in self.folds)

    @property
    def prior(self) -> float | None:
        """The overall resignation rate, or None if there were no labelled rows."""
        return _rate(self.leavers, self.n)

    def transform(self, df: DataFrame, hold_out: Column | None = None) -> DataFrame:
        """Add `<column>_te` for each fitted column. Unseen categories fall back to the prior.

        When `hold_out` assigns a row to a fold, that fold's labels are excluded from the row's
        counts and prior. This is required for training rows to prevent target leakage.
        """
        n = col("_counts.n")
        leavers = col("_counts.leavers")
        prior = lit(self.prior).cast("double")
        if hold_out is not None:
            fold_counts = try_element_at("_counts.folds", hold_out.cast("int"))
            n = n - zeroifnull(fold_counts["n"])
            leavers = leavers - zeroifnull(fold_counts["leavers"])
            for size in self.folds:
                oof_prior = _rate(self.leavers - size.leavers, self.n - size.n)
                prior = when(hold_out == size.fold, oof_prior).otherwise(prior)
        encoded = smoothed_rate(leavers, n, prior, self.smoothing)

        lookup_df = self.counts.withColumn("_counts", struct("n", "leavers", "folds"))
        for name in self.cols:
            joined_df = _join_category_lookup(df, name, lookup_df, "_counts")
            df = joined_df.withColumn(f"{name}_te", encoded).drop("_counts")
        return df

    def save(self, path: str) -> None:
        """Write the per-category counts and encodings, and the prior, to a new directory."""
        encoded = smoothed_rate(
            "leavers", "n", lit(self.prior).cast("double"), self.smoothing
        )
        self.counts.withColumn("encoded", encoded).write.parquet(f"{path}/categories")
        SharedPath(self.counts.sparkSession, f"{path}/encoder.json").create_json(
            {
                "cols": self.cols,
                "prior": self.prior,
                "smoothing": self.smoothing,
                "folds": [size._asdict() for size in self.folds],
            }
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TargetEncoder:
        """Load an encoder written by `save`."""
        metadata = SharedPath(spark, f"{path}/encoder.json").read_json()
        return cls(
            cols=tuple(metadata["cols"]),
            counts=spark.read.parquet(f"{path}/categories"),
            folds=[FoldSize(**size) for size in metadata["folds"]],
            smoothing=metadata["smoothing"],
        )


def target_encode(
    train_df: DataFrame,
    df: DataFrame,
    cols: Sequence[str],
    label: str = LABEL,
    smoothing: float = SMOOTHING,
) -> DataFrame:
    """Fit a target encoder on `train_df` and apply it to `df`."""
    return TargetEncoder.fit(train_df, cols, label, smoothing=smoothing).transform(df)


def target_encode_oof(
    train_df: DataFrame,
    cols: Sequence[str],
    label: str = LABEL,
    fold: str = "fold",
    smoothing: float = SMOOTHING,
) -> DataFrame:
    """Encode each training row using only out-of-fold labels."""
    return TargetEncoder.fit(train_df, cols, label, fold, smoothing).transform(
        train_df, col(fold)
    )


def segment_scores(encoder: TargetEncoder, df: DataFrame) -> DataFrame:
    """Add `score`, the mean of a row's encodings. Return no rows if fitted without labels."""
    total = sum(col(f"{name}_te") for name in encoder.cols)
    scored_df = encoder.transform(df).withColumn("score", total / len(encoder.cols))
    return scored_df.filter(lit(encoder.prior is not None))


def target_encode_hierarchical(
    train_df: DataFrame,
    df: DataFrame,
    parent_col: str,
    child_col: str,
    smoothing: float = SMOOTHING,
) -> DataFrame:
    """Target-encode a parent category and each (parent, child) pair.

    Adds `<parent_col>_te`, `pair_rows` (the pair's labelled row count) and `pair_te` (the pair's
    rate, smoothed towards the parent's encoding).
    """
    train_df = materialize(train_df.select(parent_col, child_col, LABEL))
    pair_counts_df = materialize(
        train_df.groupBy(parent_col, child_col).agg(*label_counts(total="pair_rows"))
    )
    encoded_df = target_encode(train_df, df, [parent_col], smoothing=smoothing)
    pair_rate = smoothed_rate(
        "leavers", "pair_rows", col(f"{parent_col}_te"), smoothing
    )
    return (
        null_safe_join(encoded_df, pair_counts_df, [parent_col, child_col])
        .withColumns({"pair_rows": zeroifnull("pair_rows"), "pair_te": pair_rate})
        .drop("leavers")
    )


def expanding_encodings(
    panel_df: DataFrame, cols: Sequence[str], smoothing: float = SMOOTHING
) -> DataFrame:
    """Compute `encoded` and `prior` for each year's categories using only earlier years."""
    counts_df = materialize(category_counts(panel_df, cols, by=["yr"]))

    def sum_previous_years(name: str, *by: str) -> Column:
        window = Window.partitionBy(*by).orderBy("yr")
        return F.sum(name).over(window) - col(name)

    priors_df = (
        counts_df.groupBy("feature", "yr")
        .agg(F.sum("n").alias("n"), F.sum("leavers").alias("leavers"))
        .withColumn(
            "prior",
            try_divide(
                sum_previous_years("leavers", "feature"),
                sum_previous_years("n", "feature"),
            ),
        )
        .drop("n", "leavers")
    )
    n, leavers = (
        sum_previous_years(name, "feature", "category") for name in ("n", "leavers")
    )
    encoded = smoothed_rate(leavers, n, col("prior"), smoothing)
    return counts_df.join(priors_df, ["feature", "yr"]).select(
        "yr", "feature", "category", "prior", encoded.alias("encoded")
    )


def apply_expanding_encodings(
    df: DataFrame, encodings_df: DataFrame, cols: Sequence[str]
) -> DataFrame:
    """Add `prior` and `<column>_te` from the `expanding_encodings` output for each row's year."""
    lookup_df = encodings_df.withColumn("_rates", struct("prior", "encoded"))
    for name in cols:
        rates = {"prior": col("_rates.prior"), f"{name}_te": col("_rates.encoded")}
        df = (
            _join_category_lookup(df, name, lookup_df, "_rates", ["yr"])
            .withColumns(rates)
            .drop("_rates")
        )
    return df


def _join_category_lookup(
    df: DataFrame,
    feature: str,
    lookup_df: DataFrame,
    value_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Join `value_col` for one feature from a lookup table keyed by `feature` and `category`."""
    entries_df = lookup_df.filter(col("feature") == feature)
    entries_df = entries_df.select(*by, col("category").alias("_category"), value_col)
    keyed_df = df.withColumn("_category", col(feature).cast("string"))
    return null_safe_join(keyed_df, entries_df, [*by, "_category"]).drop("_category")


def _rate(leavers: int, n: int) -> float | None:
    return leavers / n if n else None
