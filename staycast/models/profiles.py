"""Cluster employees with similar risk indicators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, avg, col, count, lit

from staycast.session import map_concurrently
from staycast.settings import SEED


def assign_profiles(
    df: DataFrame,
    feature_cols: Sequence[str],
    k: int = 4,
    n_init: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Add `profile`, the k-means cluster ID, numbered by descending cluster size.

    `feature_cols` must have no missing values. A single initialisation can place centroids on
    outliers, so the lowest-cost model from `n_init` runs is used.
    """
    if df.isEmpty():
        return df.withColumn("profile", lit(1))
    features_df = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(df)

    def fit_kmeans(seed_offset: int) -> KMeansModel:
        return KMeans(k=k, seed=seed + seed_offset, maxIter=30, tol=0.005).fit(
            features_df
        )

    candidates = map_concurrently(df.sparkSession, fit_kmeans, range(n_init))
    model = min(candidates, key=lambda candidate: candidate.summary.trainingCost)
    sizes = model.summary.clusterSizes
    clusters_by_size = sorted(range(len(sizes)), key=lambda cluster: -sizes[cluster])
    profile = array_position(lit(clusters_by_size), col("prediction")).cast("int")
    return model.transform(features_df).select(*df.columns, profile.alias("profile"))


def describe_profiles(profiled_df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Return the row count and feature means for each profile."""
    means = [avg(name).alias(name) for name in feature_cols]
    return profiled_df.groupBy("profile").agg(count("*").alias("size"), *means)
