"""Build per-node histograms of binned examples and use them to find the best tree splits."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_SCHEMA = pa.schema({"examples": pa.binary()})
# Sparse histogram for one tree: the indices of the non-zero cells and their weights.
HISTOGRAM_SCHEMA = pa.schema(
    {"tree": pa.int32(), "cells": pa.binary(), "weights": pa.binary()}
)
# `feature` is -1 for a node with no split. The share columns hold the fraction with label 1.
SPLITS_SCHEMA = pa.schema(
    dict.fromkeys(["tree", "node", "feature", "last_low_bin"], pa.int64())
    | dict.fromkeys(["share", "low_share", "high_share"], pa.float64())
)
# Highest bin index an example can have.
MAX_BIN = 255
# Number of examples that traverse a tree at once, sized to fit in the CPU cache.
_TRAVERSAL_BATCH_SIZE = 1 << 16


@dataclass(frozen=True, eq=False)
class Frontier:
    """A partially built tree and the nodes to split next, starting at index `first`.

    A node's high child is at `low_child` + 1. A leaf is its own low child and splits at MAX_BIN.
    `candidates` has one column of candidate features per node to split, and none of those nodes
    is deeper than `depth`. The tree samples an example if its sampling key (the `lot` field)
    times `stride`, modulo 2**64, is less than `limit`.
    """

    feature: np.ndarray
    last_low_bin: np.ndarray
    low_child: np.ndarray
    first: int
    candidates: np.ndarray
    depth: int
    stride: np.uint64
    limit: np.uint64


def _example_dtype(width: int) -> np.dtype:
    return np.dtype(
        [("bins", "u1", (width,)), ("label", "u1"), ("weight", "<f8"), ("lot", "<u8")]
    )


def pack_examples(
    thresholds: Sequence[np.ndarray], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bin the features and pack each batch into one BLOCK_SCHEMA row.

    The input columns are the features, followed by label, weight and sampling key.
    """
    for batch in batches:
        *features, label, weight, sample_key = map(np.asarray, batch.columns)
        block = np.empty(batch.num_rows, _example_dtype(len(thresholds)))
        block["bins"] = np.column_stack(
            list(map(np.searchsorted, thresholds, features))
        )
        block["label"], block["weight"], block["lot"] = (
            label,
            weight,
            sample_key.view(np.uint64),
        )
        yield pa.record_batch([[block.tobytes()]], schema=BLOCK_SCHEMA)


def count_examples(
    frontiers: Mapping[int, Frontier],
    width: int,
    bins: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partial histogram per tree, summing weights by candidate, node, label and bin."""
    packed = b"".join(
        block for batch in batches for block in batch["examples"].to_pylist()
    )
    examples = np.frombuffer(packed, _example_dtype(width))
    chunks = [
        [
            examples[name][start : start + _TRAVERSAL_BATCH_SIZE].copy()
            for name in examples.dtype.names
        ]
        for start in range(0, len(examples), _TRAVERSAL_BATCH_SIZE)
    ]
    for tree_id, frontier in frontiers.items() if chunks else ():
        weights = sum(
            _build_histogram(frontier, bins, *chunk) for chunk in chunks
        ).ravel()
        cells = np.flatnonzero(weights)
        columns = [
            [tree_id],
            [cells.astype("<i4").tobytes()],
            [weights[cells].astype("<f8").tobytes()],
        ]
        yield pa.record_batch(columns, schema=HISTOGRAM_SCHEMA)


def _build_histogram(
    tree: Frontier,
    bins: int,
    binned_features: np.ndarray,
    label: np.ndarray,
    weight: np.ndarray,
    sample_key: np.ndarray,
) -> np.ndarray:
    sampled_rows = np.flatnonzero(sample_key * tree.stride < tree.limit)
    values, offsets = binned_features.ravel(), sampled_rows * binned_features.shape[1]
    node = np.zeros(len(sampled_rows), np.intp)
    for _ in range(tree.depth):
        is_high = values.take(
            offsets + tree.feature.take(node)
        ) > tree.last_low_bin.take(node)
        node = tree.low_child.take(node) + is_high
    node -= tree.first
    num_nodes = tree.candidates.shape[1]
    if not (in_frontier := (node >= 0) & (node < num_nodes)).all():
        node, sampled_rows, offsets = (
            node[in_frontier],
            sampled_rows[in_frontier],
            offsets[in_frontier],
        )
    first_cell = (2 * node + label.take(sampled_rows)) * bins
    weights = weight.take(sampled_rows)
    cells = (
        first_cell + values.take(offsets + features.take(node))
        for features in tree.candidates
    )
    return np.stack(
        [np.bincount(cell, weights, 2 * num_nodes * bins) for cell in cells]
    )


def choose_splits(
    frontiers: Mapping[int, Frontier],
    bins: int,
    min_child_weight: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge each tree's partial histograms and yield the best split per node.

    `batches` must hold all partial histograms of the trees it covers. A split needs at least
    `min_child_weight` on each side.
    """
    histograms = {}
    for batch in batches:
        for tree_id, cells, weights in zip(*batch.to_pydict().values()):
            if tree_id not in histograms:
                histograms[tree_id] = np.zeros(
                    (*frontiers[tree_id].candidates.shape, 2, bins)
                )
            histograms[tree_id].ravel()[np.frombuffer(cells, "<i4")] += np.frombuffer(
                weights, "<f8"
            )
    for tree_id, histogram in histograms.items():
        columns = _find_best_splits(
            frontiers[tree_id], histogram, max(min_child_weight, 1)
        )
        yield pa.record_batch(
            [np.full(len(columns[0]), tree_id), *columns], schema=SPLITS_SCHEMA
        )


def _find_best_splits(
    tree: Frontier, histogram: np.ndarray, min_child_weight: int
) -> list[np.ndarray]:
    cumulative = histogram.cumsum(axis=-1).swapaxes(0, 1)
    low = cumulative.sum(axis=2)
    low_positives = cumulative[:, :, 1]
    high = low[..., -1:] - low
    high_positives = low_positives[..., -1:] - low_positives
    low_share = low_positives / np.maximum(low, 1)
    high_share = high_positives / np.maximum(high, 1)
    # Within a node, this is proportional to the decrease in Gini impurity.
    gain = (
        low
        * high
        * (low_share - high_share) ** 2
        * (np.minimum(low, high) >= min_child_weight)
    )
    node = np.arange(len(gain))
    candidate, last_low_bin = np.divmod(
        gain.reshape(len(gain), -1).argmax(axis=1), gain.shape[-1]
    )
    best_index = node, candidate, last_low_bin
    feature = np.where(gain[best_index] > 0, tree.candidates[candidate, node], -1)
    positive_shares = (
        low_share[node, 0, -1],
        low_share[best_index],
        high_share[best_index],
    )
    return [node + tree.first, feature, last_low_bin, *positive_shares]
