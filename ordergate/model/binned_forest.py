"""Level-wise random forest training for large datasets.

Follows Spark ML's algorithm: bin the features, subsample examples per tree and features per node,
and use histograms to find the split with the largest impurity decrease. Spark ML stores several
values per example and tree, which exhausts cluster memory long before the data itself would.
Here each tree's sample is derived from a hash, so an example takes only about 20 bytes.

Each level is one job: tasks build histograms for all trees, which are then shuffled by tree. Only
the best splits are collected to the driver. Weights are integers, so sums are order-independent
and the forest does not depend on how the examples are partitioned.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ordergate.functions.logic import named
from ordergate.layouts import LABEL
from ordergate.model.forest import NODE_TYPE
from ordergate.session import freeze
from ordergate.tasks import histograms

# Bound task memory by limiting the examples per task and the nodes split per tree in one job.
EXAMPLES_PER_TASK = 1 << 20
NODES_PER_JOB = 512
# Standardized values are quantized to this many steps per standard deviation.
_RESOLUTION = 1024


class BinnedExamples:
    """Binned training data built from `count` distinct rows, each with a label and a `weight`.

    `features` must be standardized, and `share` is the per-tree subsampling rate. Trees are
    cached, so increasing the depth with otherwise identical settings only trains the new levels.
    """

    def __init__(
        self,
        rows: DataFrame,
        count: int,
        features: Sequence[Column],
        max_bins: int,
        share: float,
    ):
        self._bins, self._share = max_bins, share
        self._thresholds = _thresholds(rows, features, max_bins)
        self._saplings: dict[tuple[int, int, int], _TreeBuilder] = {}
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        self._tasks = parallelism * math.ceil(count / (parallelism * EXAMPLES_PER_TASK))
        row_hash = F.xxhash64(*rows.drop("weight").columns)
        columns = [*features, F.col(LABEL).cast("int"), F.col("weight"), row_hash]
        examples_df = rows.select(
            *(col.alias(f"column_{i}") for i, col in enumerate(columns))
        )
        blocks_df = examples_df.mapInArrow(
            partial(histograms.pack_examples, self._thresholds),
            from_arrow_schema(histograms.BLOCK_SCHEMA),
        )
        self._blocks = freeze(blocks_df.repartition(self._tasks))

    def grow(
        self, trees: int, max_depth: int, min_leaf_rows: int, seed: int
    ) -> pa.ListArray:
        """Train a forest as one NODE_TYPE list per tree. Caching does not affect the result."""
        builders = [
            self._saplings.setdefault(
                (seed, min_leaf_rows, tree), _TreeBuilder(seed, tree)
            )
            for tree in range(trees)
        ]
        while frontiers := {
            tree: frontier
            for tree, builder in enumerate(builders)
            if (
                frontier := builder.frontier(
                    max_depth, len(self._thresholds), self._share
                )
            )
        }:
            for split in (
                self._find_splits(frontiers, min_leaf_rows).sort_by("node").to_pylist()
            ):
                builders[split.pop("tree")].settle(**split)
        tree_nodes = [
            builder.nodes(max_depth, self._thresholds) for builder in builders
        ]
        return pa.array(tree_nodes, pa.list_(NODE_TYPE))

    def _find_splits(
        self, frontiers: Mapping[int, histograms.Frontier], min_leaf_rows: int
    ) -> pa.Table:
        build_histograms = partial(
            histograms.count_examples, frontiers, len(self._thresholds), self._bins
        )
        choose_splits = partial(
            histograms.choose_splits, frontiers, self._bins, min_leaf_rows
        )
        return (
            self._blocks.mapInArrow(
                build_histograms, from_arrow_schema(histograms.HISTOGRAM_SCHEMA)
            )
            .repartition(min(self._tasks, len(frontiers)), "tree")
            .mapInArrow(choose_splits, from_arrow_schema(histograms.SPLITS_SCHEMA))
            .toArrow()
        )


def _thresholds(
    rows: DataFrame, features: Sequence[Column], max_bins: int
) -> list[np.ndarray]:
    """Return candidate splits per feature: midpoints, reduced to weighted quantiles if too many."""
    cells_df = (
        rows.select(
            "weight", F.posexplode(F.array(*features)).alias("feature", "value")
        )
        .groupBy("feature", F.floor(F.col("value") * _RESOLUTION).alias("cell"))
        .agg(*named(low=F.min("value"), high=F.max("value"), weight=F.sum("weight")))
    )
    thresholds = []
    for _, feature_cells in (
        cells_df.toArrow().sort_by("cell").to_pandas().groupby("feature")
    ):
        low, high, weight = (
            feature_cells[name].to_numpy() for name in ("low", "high", "weight")
        )
        midpoints = (high[:-1] + low[1:]) / 2
        if len(midpoints) >= max_bins:
            quantile_indices = np.searchsorted(
                weight.cumsum(), np.arange(1, max_bins) * (weight.sum() / max_bins)
            )
            midpoints = np.unique(midpoints.take(quantile_indices, mode="clip"))
        thresholds.append(midpoints)
    return thresholds


@dataclass(slots=True)
class _Node:
    depth: int
    share: float
    low_child: int
    feature: int = 0
    last_low_bin: int = histograms.MAX_BIN


class _TreeBuilder:
    """Builds one tree incrementally. Nodes are indexed and finalized in breadth-first order."""

    def __init__(self, seed: int, tree: int):
        self._seed = [seed % 2**64, tree]
        self._nodes = [_Node(depth=0, share=0.0, low_child=0)]
        self._settled = 0

    def frontier(
        self, max_depth: int, width: int, share: float
    ) -> histograms.Frontier | None:
        """Return the next nodes to evaluate, or None if none remain.

        The root is always evaluated, because its positive rate is needed even at depth 0.
        """
        nodes, start = self._nodes, self._settled
        num_splittable = bisect_left(nodes, max(max_depth, 1), key=attrgetter("depth"))
        if (end := min(num_splittable, start + NODES_PER_JOB)) <= start:
            return None
        rng = np.random.default_rng(self._seed)
        stride = rng.integers(2**64, dtype=np.uint64) | np.uint64(1)
        shuffled_features = rng.random((end, width))[start:].argsort(axis=1)
        return histograms.Frontier(
            feature=np.array([node.feature for node in nodes], np.intp),
            last_low_bin=np.array([node.last_low_bin for node in nodes], np.uint8),
            low_child=np.array([node.low_child for node in nodes], np.intp),
            first=start,
            candidates=shuffled_features[:, : math.isqrt(width)].T.copy(),
            depth=nodes[end - 1].depth,
            stride=stride,
            limit=np.uint64(min(int(share * 2**64), 2**64 - 1)),
        )

    def settle(
        self,
        node: int,
        feature: int,
        last_low_bin: int,
        share: float,
        low_share: float,
        high_share: float,
    ) -> None:
        """Finalize the next node from its SPLITS_SCHEMA row, adding children if it splits."""
        current, self._settled = self._nodes[node], node + 1
        current.share = share
        if feature >= 0:
            current.feature, current.last_low_bin, current.low_child = (
                feature,
                last_low_bin,
                len(self._nodes),
            )
            for child_share in (low_share, high_share):
                self._nodes.append(
                    _Node(current.depth + 1, child_share, len(self._nodes))
                )

    def nodes(self, max_depth: int, thresholds: Sequence[np.ndarray]) -> list[dict]:
        """Return the tree as NODE_TYPE records, truncated at `max_depth`."""

        def serialize_node(node: _Node) -> dict:
            if node.depth == max_depth or node.last_low_bin == histograms.MAX_BIN:
                return {"positive_share": node.share}
            return {
                "feature": node.feature,
                "threshold": float(thresholds[node.feature][node.last_low_bin]),
                "low_child": node.low_child,
                "high_child": node.low_child + 1,
            }

        return [serialize_node(node) for node in self._nodes if node.depth <= max_depth]
