"""Vectorised random forest inference over batches of rows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# A task stops adding to its prediction cache once it holds this many entries.
_MAX_CACHED_ROWS = 1 << 16


@dataclass(frozen=True, eq=False)
class Tree:
    """A decision tree stored as per-node arrays; `children` interleaves low and high children.

    A leaf is its own child, so every row can take `depth` steps without checking for a leaf.
    """

    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    positive_share: np.ndarray
    depth: int


def predict_positive_probability(
    trees: list[Tree], features: np.ndarray, cache: dict[bytes, float]
) -> np.ndarray:
    """Return the mean leaf probability across trees for each row of standardised features.

    Duplicate rows are scored only once. `cache` is updated in place for reuse across batches.
    """
    num_features = features.shape[1]
    row_bytes = (
        np.ascontiguousarray(features)
        .view(f"V{num_features * features.itemsize}")
        .ravel()
    )
    unique_rows, inverse_indices = np.unique(row_bytes, return_inverse=True)
    probs = np.array([cache.get(row, np.nan) for row in unique_rows.tolist()])
    if (is_uncached := np.isnan(probs)).any():
        probs[is_uncached] = _traverse_trees(
            trees, unique_rows[is_uncached].view(features.dtype), num_features
        )
        if len(cache) < _MAX_CACHED_ROWS:
            cache.update(
                zip(unique_rows[is_uncached].tolist(), probs[is_uncached].tolist())
            )
    return probs[inverse_indices]


def _traverse_trees(
    trees: list[Tree], values: np.ndarray, num_features: int
) -> np.ndarray:
    offsets = np.arange(0, len(values), num_features)
    prob_sums = np.zeros(len(offsets))
    for tree in trees:
        node = np.zeros(len(offsets), np.intp)
        for _ in range(tree.depth):
            is_high = values.take(
                offsets + tree.feature.take(node)
            ) > tree.threshold.take(node)
            node = tree.children.take(2 * node + is_high)
        prob_sums += tree.positive_share.take(node)
    return prob_sums / len(trees)
