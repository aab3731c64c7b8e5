"""Gradient boosting on large training sets uses little memory and matches MLlib's trees."""

import math
import threading
from concurrent.futures import ThreadPoolExecutor
from unittest import mock

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import explode, floor, lit, pmod, when, xxhash64

from staycast.models.learners import (
    BoostedTrees,
    train_classifier,
    with_score,
    with_scores,
)

INPUTS = ["smooth", "graded", "idle", "constant"]
MIN_PACKED_ROWS_TARGET = "staycast.models.learners._MIN_PACKED_ROWS"


def staff(spark, n_rows, first=0):
    def sample_uniform(salt):
        return pmod(xxhash64("id", lit(salt)), lit(100_000)) / 100_000

    continuous = sample_uniform(1) - 0.5
    ordinal = floor(sample_uniform(2) * 5)
    resigned = sample_uniform(3) < 0.05 + continuous * continuous + ordinal / 20
    return spark.range(first, first + n_rows, numPartitions=3).select(
        continuous.alias("smooth"),
        ordinal.alias("graded"),
        sample_uniform(4).alias("idle"),
        lit(1.0).alias("constant"),
        resigned.cast("int").alias("resigned"),
        (when(resigned, 3).otherwise(0.5) + sample_uniform(5)).alias("weight"),
    )


def fit(train_df, learner, packed, weight_col="weight", stop_rows=None):
    with mock.patch(MIN_PACKED_ROWS_TARGET, 0 if packed else math.inf):
        return train_classifier(
            train_df, INPUTS, weight=weight_col, learner=learner, stop_rows=stop_rows
        )


def scores(classifier, df):
    return with_score(classifier, df).toArrow()["score"].to_numpy()


def read_saved_nodes(spark, classifier, path):
    classifier.stages[-1].save(str(path))
    nodes = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect()
    return [
        [node.treeID, node.id, node.leftChild, node.rawCount, node.split.featureIndex]
        + [sum(node.split.leftCategoriesOrThreshold), node.prediction, node.gain]
        # Ignore leaf impurity: MLlib writes -1 for a leaf that it could not split.
        + [*node.impurityStats, node.impurity if node.leftChild >= 0 else 0]
        for node in sorted(nodes, key=lambda node: node[:2])
    ]


def test_large_fit_bounds_cache_size_and_unpersists(spark):
    n_rows, stop_event = 250_000, threading.Event()

    def get_cached_sizes():
        storage_info = spark.sparkContext._jsc.sc().getRDDStorageInfo()
        return {info.id(): info.memSize() + info.diskSize() for info in storage_info}

    def track_peak_bytes(excluded_ids):
        peak_bytes = 0
        while not stop_event.wait(0.05):
            peak_bytes = max(
                peak_bytes,
                sum(
                    size
                    for rdd_id, size in get_cached_sizes().items()
                    if rdd_id not in excluded_ids
                ),
            )
        return peak_bytes

    initial_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    with ThreadPoolExecutor(1) as pool:
        peak_future = pool.submit(
            track_peak_bytes, initial_rdd_ids | set(get_cached_sizes())
        )
        try:
            train_classifier(
                staff(spark, n_rows), INPUTS, learner=BoostedTrees(n_trees=10)
            )
        finally:
            stop_event.set()
    assert 0 < peak_future.result() < 32 * n_rows
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= initial_rdd_ids


@pytest.mark.parametrize(
    ("trees", "weight"),
    [
        (BoostedTrees(n_trees=10), None),
        (BoostedTrees(3, max_depth=5, max_bins=300), "weight"),
    ],
)
def test_packed_training_matches_mllib_trees(spark, tmp_path, trees, weight):
    train_df = staff(spark, 8_000)
    test_df = staff(spark, 2_000, first=10**6)
    packed_model, mllib_model = (
        fit(train_df, trees, packed, weight) for packed in (True, False)
    )
    np.testing.assert_allclose(
        read_saved_nodes(spark, packed_model, tmp_path / "packed"),
        read_saved_nodes(spark, mllib_model, tmp_path / "plain"),
        rtol=1e-9,
        atol=1e-9,
    )
    packed_model.save(str(tmp_path / "model"))
    reloaded = PipelineModel.load(str(tmp_path / "model"))
    np.testing.assert_allclose(
        scores(reloaded, test_df), scores(mllib_model, test_df), 0, 1e-12
    )


def test_packed_training_matches_mllib_early_stopping(spark):
    train_df = staff(spark, 8_000)
    validation_df = staff(spark, 3_000, first=10**6)
    learner = BoostedTrees(n_trees=50)
    packed_model, mllib_model = (
        fit(train_df, learner, packed, stop_rows=validation_df)
        for packed in (True, False)
    )
    assert (
        packed_model.stages[-1].getNumTrees == mllib_model.stages[-1].getNumTrees < 50
    )
    np.testing.assert_allclose(
        scores(packed_model, validation_df),
        scores(mllib_model, validation_df),
        0,
        1e-12,
    )


def test_scores_are_independent_of_task_count(spark):
    train_df = staff(spark, 120_000)
    learner = BoostedTrees(n_trees=2)
    single_task_model = fit(train_df, learner, packed=True)
    limits = {"_MAX_ROWS_PER_TASK": 15_000, "_MAX_DIRECT_SUMS": 2}
    with mock.patch.multiple("staycast.models.boosting", **limits):
        multi_task_model = fit(train_df, learner, packed=True)
    np.testing.assert_array_equal(
        scores(single_task_model, train_df), scores(multi_task_model, train_df)
    )


def test_batch_scoring_matches_mllib_including_bin_edges(spark):
    train_df = staff(spark, 8_000)
    deep_learner = BoostedTrees(2, max_depth=9, min_leaf_share=0, max_bins=300)
    models = {
        "deep": fit(train_df, deep_learner, packed=False),
        "few": fit(train_df, BoostedTrees(3), packed=True),
    }
    bin_edges = [0.0, -0.0, *models["deep"].stages[0].getSplitsArray()[0]]
    bin_edge_df = staff(spark, 5).withColumn("smooth", explode(lit(bin_edges)))
    test_df = staff(spark, 2_000, first=10**6).union(bin_edge_df)
    with mock.patch(MIN_PACKED_ROWS_TARGET, 0):
        actual = with_scores(models, test_df, 8_000).toArrow()
    for name, classifier in models.items():
        np.testing.assert_allclose(
            actual[name].to_numpy(), scores(classifier, test_df), 0, 1e-14
        )
