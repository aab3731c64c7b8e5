"""Per-task aggregations over the training rows for gradient-boosted trees.

Rows are stored in blocks of arrays, using one byte per feature value. This module is shipped with
each task and imports nothing else from the library, which may not be installed on executors.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

Block = dict[str, np.ndarray]
# The lower bin edges of each feature.
Edges = Sequence[Sequence[float]]
# Each split is (node, feature index, last left bin). Split k creates nodes 2k + 1 and 2k + 2.
Splits = Sequence[tuple[int, int, int]]
# A tree's splits and each node's contribution to the margin (half the log odds).
BoostingStep = tuple[Splits, np.ndarray]

_BLOCK_ROWS = 1 << 15


def pack(batches: Iterable[pa.RecordBatch], edges: Edges) -> Iterator[pa.RecordBatch]:
    """Serialize (features..., label, weight) rows into one binary value per block."""
    buffer = None
    for batch in batches:
        buffer = pa.Table.from_batches(
            [*(buffer.to_batches() if buffer else ()), batch]
        )
        while buffer.num_rows >= _BLOCK_ROWS:
            yield _packed(buffer.slice(0, _BLOCK_ROWS), edges)
            buffer = buffer.slice(_BLOCK_ROWS)
    if buffer:
        yield _packed(buffer, edges)


def unpack(row: Sequence[bytes]) -> Block:
    """Deserialize a block from a row produced by `pack`."""
    return pickle.loads(row[0])


def inputs_at(block: Block, positions: Sequence[int]) -> Block:
    """Return the block with only the features at `positions`."""
    return {**block, "bins": block["bins"][list(positions)]}


def advance(block: Block, steps: Sequence[BoostingStep]) -> Block:
    """Return the block with the given trees' predictions added to its margins."""
    if not steps:
        return block
    margin = np.broadcast_to(block["margin"], block["bins"].shape[1]).copy()
    leaf = np.empty(len(margin), np.intp)
    delta = np.empty_like(margin)
    for splits, values in steps:
        leaf[:] = _assign_leaves(block, splits)
        margin += values.take(leaf, out=delta, mode="clip")
    return {**block, "margin": margin}


def scores(
    features: Sequence[pa.Array], edges: Edges, steps: Sequence[BoostingStep]
) -> pa.Array:
    """Predict the positive-class probability for each row of `features`."""
    bins = _bins([values.to_numpy(zero_copy_only=False) for values in features], edges)
    margin = advance({"bins": bins, "margin": np.zeros(bins.shape[1])}, steps)["margin"]
    return pa.array(1 / (1 + np.exp(-2 * margin)))


def rows_in(block: Block, splits: Splits, nodes: Sequence[int]) -> Block:
    """Filter the block to the rows that `splits` routes to one of `nodes`."""
    leaf = _assign_leaves(block, splits)
    row_idx = np.flatnonzero(np.logical_or.reduce([leaf == node for node in nodes]))
    # Clip the indices: before the first tree, all rows share a single zero margin.
    row_fields = (name for name in block if name != "weights")
    return {
        **block,
        **{name: block[name].take(row_idx, -1, mode="clip") for name in row_fields},
    }


def bin_sums(
    block: Block,
    splits: Splits,
    nodes: Sequence[int],
    n_bins: int,
    is_first: bool,
    with_weights: bool = True,
) -> np.ndarray:
    """Build per-feature histograms of weights and weighted targets for each of `nodes`."""
    weight = _decode_weights(block)
    n_nodes = 2 * len(splits) + 1
    weighted_target = weight * _pseudo_residuals(block, is_first)
    terms = (weight, weighted_target) if with_weights else (weighted_target,)
    offsets = (
        _assign_leaves(block, splits).astype(np.min_scalar_type(n_nodes * n_bins))
        * n_bins
    )
    flat_idx = np.empty(len(offsets), np.intp)
    sums = np.empty((len(terms), len(block["bins"]), n_nodes * n_bins))
    for feature_idx, bins in enumerate(block["bins"]):
        flat_idx[:] = offsets + bins
        sums[:, feature_idx] = [
            np.bincount(flat_idx, term, n_nodes * n_bins) for term in terms
        ]
    return np.moveaxis(sums.reshape(len(terms), -1, n_nodes, n_bins), 2, 0)[list(nodes)]


def leaf_sums(block: Block, steps: Sequence[BoostingStep]) -> np.ndarray:
    """Sum row counts, weights, weighted targets and weighted squared targets per tree leaf."""
    block, weight, sums = {**block, "margin": np.zeros(1)}, _decode_weights(block), []
    for splits, values in steps:
        leaf, target = _assign_leaves(block, splits).astype(np.intp), _pseudo_residuals(
            block, not sums
        )
        terms = None, weight, weight * target, weight * target * target
        sums.append([np.bincount(leaf, term, len(values)) for term in terms])
        block["margin"] = block["margin"] + values.take(leaf, mode="clip")
    return np.hstack(sums)


def loss_sums(block: Block) -> np.ndarray:
    """Return the total weighted deviance (twice the natural-log loss) and the total weight."""
    weight = _decode_weights(block)
    deviance = 2 * np.logaddexp(0, -2 * block["sign"] * block["margin"])
    return np.array([(weight * deviance).sum(), weight.sum()])


def _packed(rows: pa.Table, edges: Edges) -> pa.RecordBatch:
    *features, label, weight = (column.to_numpy() for column in rows.columns)
    weights, weight_codes = np.unique(weight, return_inverse=True)
    if not (
        np.isin(label, (0, 1)).all() and np.isfinite(weights).all() and weights[0] >= 0
    ):
        raise ValueError("labels must be 0 or 1, and weights finite and not negative")
    block = {
        "bins": _bins(features, edges),
        "sign": (2 * label - 1).astype(np.int8),
        "weights": weights,
        "weight_codes": _downcast_unsigned(weight_codes),
        "margin": np.zeros(1),
    }
    return pa.record_batch({"block": [pickle.dumps(block)]})


def _bins(features: Sequence[np.ndarray], edges: Edges) -> np.ndarray:
    if any(np.isnan(values).any() for values in features):
        raise ValueError("rows must have no missing input")
    bins = [
        np.searchsorted(starts, values, "right") - 1
        for starts, values in zip(edges, features)
    ]
    return _downcast_unsigned(np.array(bins))


def _downcast_unsigned(numbers: np.ndarray) -> np.ndarray:
    return numbers.astype(np.min_scalar_type(numbers.max(initial=0)))


def _decode_weights(block: Block) -> np.ndarray:
    return block["weights"].take(block["weight_codes"], mode="clip")


def _pseudo_residuals(block: Block, is_first: bool) -> np.ndarray:
    """Return -1/+1 labels for the first tree and the negative deviance gradient for later trees."""
    sign = block["sign"]
    if is_first:
        return sign
    odds = 2 * sign * block["margin"]
    np.exp(odds, out=odds)
    odds += 1
    return np.divide(4 * sign, odds, out=odds)


def _assign_leaves(block: Block, splits: Splits) -> np.ndarray:
    node_ids = np.zeros(block["bins"].shape[1], np.min_scalar_type(2 * len(splits)))
    for split_idx, (node, feature_idx, threshold) in enumerate(splits):
        delta = (
            (block["bins"][feature_idx] > threshold)
            .view(np.uint8)
            .astype(node_ids.dtype, copy=False)
        )
        delta += 2 * split_idx + 1 - node
        delta *= (node_ids == node).view(np.uint8)
        node_ids += delta
    return node_ids
