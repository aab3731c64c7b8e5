"""Preprocessing for model training: time-based splits, imputation, class weights and scaling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from staycast.functions.numbers import finite
from staycast.functions.scoring import is_labelled, label_counts
from staycast.settings import LABEL


def split_by_period(
    rows: DataFrame, period_col: str, train_end: int, valid_end: int
) -> DataFrame:
    """Add `split`: 'train' through `train_end`, 'valid' through `valid_end`, then 'test'."""
    period = col(period_col)
    return rows.withColumn(
        "split",
        when(period <= train_end, "train")
        .when(period <= valid_end, "valid")
        .when(period > valid_end, "test"),
    )


def fill_value(name: str) -> Column:
    """Return an aggregate expression for the mean of a column's finite values, or 0 if none."""
    return coalesce(finite(avg(finite(name))), lit(0.0)).alias(name)


def fit_fill_values(train: DataFrame, cols: Sequence[str]) -> dict[str, float]:
    """Compute the `fill_value` of each column from the training set."""
    return train.agg(*map(fill_value, cols)).first().asDict()


def fill_missing(
    rows: DataFrame, fill_values: Mapping[str, float], mark: bool = True
) -> DataFrame:
    """Impute null and non-finite values, adding `<column>_missing` indicators if `mark` is set."""
    imputed = {
        name: coalesce(finite(name), lit(value)) for name, value in fill_values.items()
    }
    indicators = {
        f"{name}_missing": finite(name).isNull().cast("int")
        for name in fill_values
        if mark
    }
    return rows.withColumns({**imputed, **indicators})


def impute_missing(train: DataFrame, rows: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Impute missing values in `rows` with means computed from `train` only."""
    return fill_missing(rows, fit_fill_values(train, cols))


def balanced_weight(label: str, n_labelled: int, n_leavers: int) -> Column:
    """Return the sample weight that gives each class a total weight of `n_labelled` / 2."""
    class_size = when(col(label) == 1, n_leavers).otherwise(n_labelled - n_leavers)
    return try_divide(lit(n_labelled), 2.0 * class_size)


def class_weights(train: DataFrame, label: str = LABEL) -> DataFrame:
    """Return the labelled rows with a `weight` column that corrects for class imbalance."""
    n_labelled, n_leavers = train.agg(*label_counts(label)).first()
    return train.filter(is_labelled(label)).withColumn(
        "weight", balanced_weight(label, n_labelled, n_leavers)
    )


def standardise(rows: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace columns with their z-scores. Missing values and constant columns become 0."""

    def mean_and_stddev(name: str) -> Column:
        value = finite(name)
        stddev = when(F.min(value) < F.max(value), stddev_pop(value))
        return struct(avg(value), stddev).alias(name)

    def z_score(name: str, mean: float | None, stddev: float | None) -> Column:
        return (
            coalesce((finite(name) - mean) / stddev, lit(0.0)) if stddev else lit(0.0)
        )

    stats = rows.agg(*map(mean_and_stddev, cols)).first()
    return rows.withColumns({name: z_score(name, *stats[name]) for name in cols})
