"""Compute exact, additive feature contributions for boosted trees (Lundberg et al., 2018).

Contributions are Shapley (SHAP) values in log odds. When a feature is absent from a coalition, a
row follows both branches of its splits, weighted by the fraction of training rows in each. Rows
are explained within their partition, without a shuffle and without scoring modified copies.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    lit,
    pandas_udf,
    posexplode,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from staycast.models.risk_model import RiskModel
from staycast.sources.scratch import scratch_path


class Interval(NamedTuple):
    """A feature's value range on the path to a leaf, and the `share` of rows passing its splits."""

    above: float = -math.inf
    up_to: float = math.inf
    share: float = 1.0


class Leaf(NamedTuple):
    """A leaf's contribution to the log odds, and its decision path keyed by feature index."""

    log_odds: float
    path: Mapping[int, Interval]


def with_contributions(model: RiskModel, prepared_df: DataFrame) -> DataFrame:
    """Add `base_log_odds` and the struct `parts`, which together sum to the score's log odds.

    `prepared_df` must contain all model features, with no missing values.
    """
    leaves = read_leaves(prepared_df.sparkSession, model)
    base_log_odds = sum(
        leaf.log_odds * math.prod(i.share for i in leaf.path.values())
        for leaf in leaves
    )
    shapley_tables = [_shapley_table(leaf) for leaf in leaves if leaf.path]

    @pandas_udf(StructType([StructField(name, DoubleType()) for name in model.inputs]))
    def compute_contributions(features_pdf: pd.DataFrame) -> pd.DataFrame:
        values = features_pdf.to_numpy().T
        contributions = np.zeros(values.shape)
        for feature_indices, lower, upper, table in shapley_tables:
            path_values = values[feature_indices]
            in_interval = (path_values > lower) & (path_values <= upper)
            contributions[feature_indices] += table[
                :, (1 << np.arange(len(feature_indices))) @ in_interval
            ]
        return pd.DataFrame(contributions.T, columns=features_pdf.columns)

    return prepared_df.withColumns(
        {
            "base_log_odds": lit(base_log_odds),
            "parts": compute_contributions(struct(*model.inputs)),
        }
    )


def employee_contributions(model: RiskModel, employees_df: DataFrame) -> DataFrame:
    """Return one row per employee and feature, with its preprocessed `value` and contribution."""
    contributions_df = with_contributions(model, model.score(employees_df))
    value = coalesce(
        *[when(col("feature") == name, col(name)) for name in model.inputs]
    )
    return _rank_contributions(contributions_df, model.inputs).select(
        "employee_id",
        "score",
        "base_log_odds",
        "feature",
        value.alias("value"),
        "contribution",
        "factor_rank",
    )


def group_contributions(
    model: RiskModel, employees_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the mean contribution for each group and feature."""
    means = struct(*[avg(col("parts")[name]).alias(name) for name in model.inputs])
    grouped_df = (
        with_contributions(model, model.preprocessor.transform(employees_df))
        .groupBy(*group_cols)
        .agg(count("*").alias("headcount"), means.alias("parts"))
    )
    return _rank_contributions(grouped_df, model.inputs)


def read_leaves(spark: SparkSession, model: RiskModel) -> list[Leaf]:
    """Collect the leaves of all trees. Hyperparameters bound their count, regardless of data size.

    The model is saved and read back because MLlib exposes per-node row counts only in that format.
    """
    gbt_model = model.classifier.stages[-1]
    if not isinstance(gbt_model, GBTClassificationModel):
        raise ValueError(
            f"contributions need boosted trees, not a {model.learner.name} model"
        )
    path = scratch_path(spark)
    gbt_model.save(path)
    node_rows = (
        spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect()
    )
    nodes = {(node.treeID, node.id): node for node in node_rows}
    edges = model.classifier.stages[0].getSplitsArray()
    # The trees' weighted sum is half the log odds.
    return [
        Leaf(
            leaf.log_odds,
            {
                idx: _to_value_interval(interval, edges[idx])
                for idx, interval in leaf.path.items()
            },
        )
        for tree_id, weight in enumerate(gbt_model.treeWeights)
        for leaf in _iter_leaves(nodes[tree_id, 0], nodes, 2 * weight, {})
    ]


def _to_value_interval(bin_interval: Interval, edges: Sequence[float]) -> Interval:
    """Convert an interval of bin indices to feature values. A bin ends just below the next edge."""
    bounds = (
        (
            bound
            if math.isinf(bound)
            else math.nextafter(edges[math.floor(bound) + 1], -math.inf)
        )
        for bound in (bin_interval.above, bin_interval.up_to)
    )
    return Interval(*bounds, bin_interval.share)


def _iter_leaves(
    node: Row,
    nodes: Mapping[tuple[int, int], Row],
    scale: float,
    path: Mapping[int, Interval],
) -> Iterator[Leaf]:
    if node.leftChild < 0:
        yield Leaf(scale * node.prediction, path)
        return
    feature_idx, (threshold,) = (
        node.split.featureIndex,
        node.split.leftCategoriesOrThreshold,
    )
    lower, upper, share = path.get(feature_idx, Interval())
    left = nodes[node.treeID, node.leftChild]
    right = nodes[node.treeID, node.rightChild]
    left_fraction = left.rawCount / (left.rawCount + right.rawCount)
    for child, interval in (
        (left, Interval(lower, min(upper, threshold), share * left_fraction)),
        (right, Interval(max(lower, threshold), upper, share * (1 - left_fraction))),
    ):
        yield from _iter_leaves(child, nodes, scale, {**path, feature_idx: interval})


def _shapley_table(leaf: Leaf) -> tuple[list[int], np.ndarray, np.ndarray, np.ndarray]:
    """Return a leaf's feature indices, bounds, and Shapley values per bitmask of matched intervals.

    A leaf's expected value is a product with one factor per feature. The Shapley value of a product
    is the integral of a polynomial (Owen, 1972), which Gaussian quadrature computes exactly.
    """
    depth = len(leaf.path)
    lower, upper, share = np.array(list(leaf.path.values())).T[:, :, None]
    in_interval = (np.arange(2**depth) >> np.arange(depth)[:, None]) & 1
    integral = np.zeros(in_interval.shape)
    for point, weight in zip(*np.polynomial.legendre.leggauss(depth)):
        factors = share + (point + 1) / 2 * (in_interval - share)
        integral += weight / 2 * factors.prod(axis=0) / factors
    return (
        list(leaf.path),
        lower,
        upper,
        leaf.log_odds * (in_interval - share) * integral,
    )


def _rank_contributions(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Explode `parts` into rows ranked by descending contribution, breaking ties by name."""
    entries = [
        struct((-col("parts")[name]).alias("relief"), lit(name).alias("feature"))
        for name in feature_cols
    ]
    return (
        df.select("*", posexplode(sort_array(array(*entries))).alias("place", "entry"))
        .withColumns(
            {
                "feature": col("entry.feature"),
                "contribution": -col("entry.relief"),
                "factor_rank": col("place") + 1,
            }
        )
        .drop("parts", "place", "entry")
    )
