"""Train MLlib `GBTClassifier` trees on datasets that are too large for MLlib's own fit.

MLlib caches several objects per row and scans them all at each level of each tree, reading from
disk once they exceed executor memory. Here a row takes one byte per feature plus ten bytes. Each
level is one Spark job that builds histograms by node, feature and bin, and tasks return only those
histograms. The loss, split criterion and early stopping match MLlib, and the result is an MLlib
model.
"""

from __future__ import annotations

import math
import operator
import sys
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, closing
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, SparkContext, StorageLevel, cloudpickle
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit

from staycast.models import blocks
from staycast.models.binning import subset_bucketizer, fit_quantile_bins

cloudpickle.register_pickle_by_value(blocks)

_MIN_ROWS_PER_TASK = 1_000_000
_MAX_ROWS_PER_TASK = 4_000_000
# Above this many partitions, partial sums are combined on the executors first.
_MAX_DIRECT_SUMS = 200
# Reapplying the latest trees in every job is cheaper than persisting margins after each tree.
_TREES_PER_PERSIST = 8
# Targets lie in [-4, 4], so this bounds both the targets and their squares.
_MAX_TERM = 16
# A difference of sums below this fraction of the total weight is treated as rounding error.
_ROUNDING_TOLERANCE = 1e-13


@dataclass(frozen=True)
class _Tree:
    """A tree's splits, split gains, mean target per node, and weight in the ensemble."""

    splits: blocks.Splits
    gains: Sequence[float]
    means: Sequence[float]
    weight: float

    @property
    def step(self) -> blocks.BoostingStep:
        return self.splits, self.weight * np.array(self.means)


@dataclass(frozen=True)
class PackedBlocks:
    """An RDD of blocks holding `n` binned rows in total."""

    blocks: RDD
    n: int


class TreeInputs:
    """Training features `cols`, binned and packed once and shared by fits on any subset of them.

    Features are binned independently, so sharing the bins does not affect the trees. Cores are
    divided among the `fits` concurrent fits, since more tasks would only add startup overhead.
    """

    def __init__(
        self,
        rows: DataFrame,
        cols: Sequence[str],
        label: str,
        weight: str | None,
        fits: int = 1,
    ) -> None:
        self._rows = rows
        self._cols = list(cols)
        self._label = label
        self._weight = weight
        self._fits = fits
        self._bins: dict[int, Bucketizer] = {}
        self._packed: dict[int, RDD] = {}
        self._lock = threading.Lock()

    def covers(self, cols: Sequence[str]) -> bool:
        return set(cols) <= set(self._cols)

    def bins(self, cols: Sequence[str], max_bins: int) -> Bucketizer:
        """Return the `fit_quantile_bins` bucketizer for `cols`, fitting once per `max_bins`."""
        with self._lock:
            if max_bins not in self._bins:
                self._bins[max_bins] = fit_quantile_bins(
                    self._rows, self._cols, max_bins, self._weight
                )
        return subset_bucketizer(self._bins[max_bins], cols)

    def packed(self, cols: Sequence[str], max_bins: int, n_rows: int) -> PackedBlocks:
        """Return all `n_rows` training rows as packed blocks of the binned `cols`."""
        bucketizer = self.bins(self._cols, max_bins)
        with self._lock:
            if max_bins not in self._packed:
                self._packed[max_bins] = self.pack(
                    self._rows, bucketizer, n_rows
                ).blocks
        select_cols = partial(
            blocks.inputs_at, positions=[self._cols.index(name) for name in cols]
        )
        return PackedBlocks(self._packed[max_bins].map(select_cols), n_rows)

    def pack(
        self, rows: DataFrame, bucketizer: Bucketizer, n_rows: int
    ) -> PackedBlocks:
        """Bin and pack any DataFrame of `n_rows` rows that has the training columns."""
        weight = col(self._weight) if self._weight else lit(1)
        numeric_df = rows.select(
            *[col(name).cast("double") for name in bucketizer.getInputCols()],
            col(self._label).cast("double").alias("_label"),
            weight.cast("double").alias("_weight"),
        )
        cores = rows.sparkSession.sparkContext.defaultParallelism / self._fits
        n_partitions = math.ceil(
            max(1, min(cores, n_rows / _MIN_ROWS_PER_TASK), n_rows / _MAX_ROWS_PER_TASK)
        )
        pack = partial(
            blocks.pack, edges=[edges[:-1] for edges in bucketizer.getSplitsArray()]
        )
        packed_df = numeric_df.mapInArrow(pack, "block binary").repartition(
            n_partitions
        )
        return PackedBlocks(packed_df.rdd.map(blocks.unpack), n_rows)


class _BoostingState:
    """Binned rows persisted on executors, plus the trees so far. Lost partitions are recomputed."""

    def __init__(self, rows: PackedBlocks) -> None:
        self.steps: list[blocks.BoostingStep] = []
        self._n = rows.n
        self._depth = 1 if rows.blocks.getNumPartitions() <= _MAX_DIRECT_SUMS else 2
        self._root_weights: list[np.ndarray] = []
        self._stores: list[RDD] = []
        self._store(rows.blocks)

    def total(
        self,
        sum_block: Callable[[blocks.Block], np.ndarray],
        max_per_row: float | np.ndarray,
        row_filter: Callable[[blocks.Block], blocks.Block] | None = None,
    ) -> np.ndarray:
        """Aggregate `sum_block` over all blocks, after applying the optional `row_filter`.

        No row may contribute more than `max_per_row`. Block sums are added as fixed-point integers,
        so the result does not depend on partitioning or task order.
        """
        if len(self.steps) - self._stored >= _TREES_PER_PERSIST:
            self._store(self._caught_up(self._stores[-1]))
        current_rdd = self._caught_up(
            self._stores[-1].map(row_filter) if row_filter else self._stores[-1]
        )
        scale = np.ldexp(1.0, np.frexp(self._n * max_per_row)[1] - 62)
        fixed_point_rdd = current_rdd.map(
            lambda block: np.rint(sum_block(block) / scale).astype(np.int64)
        )
        total = fixed_point_rdd.treeReduce(operator.add, self._depth)
        while len(self._stores) > 1:
            self._stores.pop(0).unpersist()
        return total * scale

    def root_sums(
        self, sum_block: Callable[..., np.ndarray], max_per_row: float
    ) -> np.ndarray:
        """Return the `bin_sums` of all rows. Weights never change, so they are summed only once."""
        needs_weights = not self._root_weights
        sum_root = partial(sum_block, splits=[], nodes=[0], with_weights=needs_weights)
        *weights, targets = self.total(sum_root, max_per_row)[0]
        self._root_weights += weights
        return np.array([*self._root_weights, targets])

    @cached_property
    def heaviest(self) -> float:
        """The maximum row weight."""
        return self._stores[-1].map(lambda block: block["weights"].max()).max()

    def loss(self) -> float:
        """Return the mean deviance of the current ensemble."""
        max_margin = sum(np.abs(values).max() for _, values in self.steps)
        deviance, weight = self.total(
            blocks.loss_sums, self.heaviest * (4 * max_margin + 2)
        )
        return deviance / weight

    def close(self) -> None:
        for rdd in self._stores:
            rdd.unpersist()

    def _caught_up(self, rdd: RDD) -> RDD:
        return rdd.map(partial(blocks.advance, steps=self.steps[self._stored :]))

    def _store(self, rdd: RDD) -> None:
        self._stores.append(rdd.persist(StorageLevel.MEMORY_AND_DISK))
        self._stored = len(self.steps)


def fit_gbt(
    estimator: GBTClassifier,
    bucketizer: Bucketizer,
    train_blocks: PackedBlocks,
    validation_blocks: PackedBlocks | None = None,
) -> GBTClassificationModel:
    """Fit the model that `estimator` would fit on all rows of `train_blocks`, up to rounding error.

    With `validation_blocks`, training stops early at the first tree that does not improve the
    validation loss enough, and that tree is discarded.
    """
    n_bins = max(map(len, bucketizer.getSplitsArray())) - 1
    trees = []
    best_loss = math.inf
    with ExitStack() as stack:
        train_state = stack.enter_context(closing(_BoostingState(train_blocks)))
        if validation_blocks is not None:
            validation_state = stack.enter_context(
                closing(_BoostingState(validation_blocks))
            )
        for _ in range(estimator.getMaxIter()):
            tree = _grow_tree(train_state, estimator, n_bins)
            if validation_blocks is not None:
                validation_state.steps.append(tree.step)
                loss = validation_state.loss()
                if best_loss - loss < estimator.getValidationTol() * max(loss, 0.01):
                    break
                best_loss = loss
            trees.append(tree)
            train_state.steps.append(tree.step)
        max_per_row = np.array([[1], *[[train_state.heaviest * _MAX_TERM]] * 3])
        leaf_stats = train_state.total(
            partial(blocks.leaf_sums, steps=train_state.steps), max_per_row
        )
    return _to_mllib_model(
        estimator, trees, leaf_stats.T, len(bucketizer.getInputCols())
    )


def batch_score(bucketizer: Bucketizer, model: GBTClassificationModel) -> Column:
    """Return the probability that `model` predicts for each binned row, up to rounding error.

    Scoring is vectorised over column batches, whereas MLlib builds several vectors per row.
    """
    edges = [splits[:-1] for splits in bucketizer.getSplitsArray()]
    steps = [
        _tree_to_boosting_step(tree, weight)
        for tree, weight in zip(model.trees, model.treeWeights)
    ]

    @arrow_udf("double")
    def score(*features: pa.Array) -> pa.Array:
        return blocks.scores(features, edges, steps)

    return score(*[col(name).cast("double") for name in bucketizer.getInputCols()])


def _tree_to_boosting_step(
    tree: DecisionTreeRegressionModel, weight: float
) -> blocks.BoostingStep:
    nodes, splits = [tree._java_obj.rootNode()], []
    for node_id, node in enumerate(nodes):
        if node.numDescendants():
            split = node.split()
            splits.append(
                (node_id, split.featureIndex(), math.floor(split.threshold()))
            )
            nodes += node.leftChild(), node.rightChild()
    return splits, weight * np.array([node.prediction() for node in nodes])


def _grow_tree(rows: _BoostingState, estimator: GBTClassifier, n_bins: int) -> _Tree:
    """Grow the next tree, running one Spark job per level.

    Uses histogram subtraction: only the child with less weight is aggregated, and its sibling's
    histogram is derived from the parent's.
    """
    is_first = not rows.steps
    max_per_row = rows.heaviest * _MAX_TERM
    sum_block = partial(blocks.bin_sums, n_bins=n_bins, is_first=is_first)
    level_hists = {0: rows.root_sums(sum_block, max_per_row)}
    total_weight, target_sum = level_hists[0][:, 0].sum(axis=1)
    splits = []
    gains = []
    means = [float(target_sum / total_weight)]
    for depth in range(1, estimator.getMaxDepth() + 1):
        siblings = {}
        for node_id, parent_hist in sorted(level_hists.items()):
            if best_split := _find_best_split(
                *parent_hist, estimator.getMinWeightFractionPerNode() * total_weight
            ):
                feature_idx, split_bin, gain, *child_means = best_split
                smaller_child = len(means)
                larger_child = len(means) + 1
                if (
                    2 * parent_hist[0, feature_idx, : split_bin + 1].sum()
                    > parent_hist[0, feature_idx].sum()
                ):
                    smaller_child, larger_child = larger_child, smaller_child
                siblings[smaller_child] = larger_child, parent_hist
                splits.append((node_id, feature_idx, split_bin))
                gains.append(gain)
                means += child_means
        if not siblings or depth == estimator.getMaxDepth():
            break
        node_kwargs = {"splits": tuple(splits), "nodes": tuple(siblings)}
        child_hists = rows.total(
            partial(sum_block, **node_kwargs),
            max_per_row,
            partial(blocks.rows_in, **node_kwargs),
        )
        level_hists = dict(zip(siblings, child_hists))
        for smaller_child, (larger_child, parent_hist) in siblings.items():
            sibling_hist = parent_hist - level_hists[smaller_child]
            level_hists[larger_child] = np.where(
                sibling_hist[0] > _ROUNDING_TOLERANCE * total_weight, sibling_hist, 0
            )
    return _Tree(splits, gains, means, 1.0 if is_first else estimator.getStepSize())


def _find_best_split(
    weights: np.ndarray, targets: np.ndarray, min_child_weight: float
) -> tuple | None:
    """Find the split with the largest variance reduction.

    Return (feature index, last left bin, gain, left mean, right mean), or None if no valid split
    reduces the variance. Ties are broken by lowest feature index, then lowest bin.
    """
    left = np.cumsum([weights, targets], axis=2)
    right = left[:, :, -1:] - left
    smaller_weight = np.minimum(left[0], right[0])
    with np.errstate(divide="ignore", invalid="ignore"):
        left_mean = left[1] / left[0]
        right_mean = right[1] / right[0]
        gain = (
            (left_mean - right_mean) ** 2 * (left[0] * right[0]) / left[0, :, -1:] ** 2
        )
    gain = np.where(
        (smaller_weight > 0) & (smaller_weight >= min_child_weight), gain, 0
    )
    best_idx = np.unravel_index(gain.argmax(), gain.shape)
    if gain[best_idx] < sys.float_info.epsilon:
        return None
    return (
        *map(int, best_idx),
        float(gain[best_idx]),
        float(left_mean[best_idx]),
        float(right_mean[best_idx]),
    )


def _to_mllib_model(
    estimator: GBTClassifier,
    trees: Sequence[_Tree],
    leaf_stats: np.ndarray,
    n_features: int,
) -> GBTClassificationModel:
    """Build an MLlib model, including the node statistics used by importances and explanations."""
    gateway = SparkContext._gateway
    jvm_spark = SparkContext._jvm.org.apache.spark
    ml = jvm_spark.ml
    tree_cls = jvm_spark.ml.regression.DecisionTreeRegressionModel
    java_trees = gateway.new_array(tree_cls, len(trees))
    for tree_id, root in enumerate(_build_root_nodes(trees, leaf_stats)):
        java_trees[tree_id] = tree_cls(f"{estimator.uid}_{tree_id}", root, n_features)
    weights = _to_java_double_array([tree.weight for tree in trees])
    java_model = ml.classification.GBTClassificationModel(
        estimator.uid, java_trees, weights, n_features, 2
    )
    estimator._to_java().copyValues(java_model, ml.param.ParamMap())
    return GBTClassificationModel._from_java(java_model)


def _build_root_nodes(trees: Sequence[_Tree], leaf_stats: np.ndarray) -> Iterator:
    jvm_spark = SparkContext._jvm.org.apache.spark
    variance_cls = jvm_spark.mllib.tree.impurity.VarianceCalculator
    split_cls = jvm_spark.ml.tree.ContinuousSplit
    leaf_cls = jvm_spark.ml.tree.LeafNode
    internal_cls = jvm_spark.ml.tree.InternalNode
    for tree, sums in zip(
        trees, np.split(leaf_stats, np.cumsum([len(tree.means) for tree in trees]))
    ):
        split_idx_by_node = {
            split[0]: split_idx for split_idx, split in enumerate(tree.splits)
        }
        java_nodes = {}
        for node_id, split_idx in reversed(split_idx_by_node.items()):
            sums[node_id] = sums[2 * split_idx + 1] + sums[2 * split_idx + 2]
        for node_id, mean in reversed(list(enumerate(tree.means))):
            stats = variance_cls(
                _to_java_double_array(sums[node_id, 1:]), round(sums[node_id, 0])
            )
            if (split_idx := split_idx_by_node.get(node_id)) is None:
                java_nodes[node_id] = leaf_cls(mean, stats.calculate(), stats)
                continue
            _, feature_idx, split_bin = tree.splits[split_idx]
            split_args = (
                java_nodes[2 * split_idx + 1],
                java_nodes[2 * split_idx + 2],
                split_cls(feature_idx, split_bin + 0.5),
            )
            java_nodes[node_id] = internal_cls(
                mean, stats.calculate(), tree.gains[split_idx], *split_args, stats
            )
        yield java_nodes[0]


def _to_java_double_array(values: Sequence[float]):
    gateway = SparkContext._gateway
    array = gateway.new_array(gateway.jvm.double, len(values))
    for i, value in enumerate(values):
        array[i] = float(value)
    return array
