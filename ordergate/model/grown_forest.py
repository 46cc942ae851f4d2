"""Convert a fitted Spark ML forest to the reorder model's storage format."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.regression import RandomForestRegressionModel

from ordergate.model.forest import NODE_TYPE

_NODE_LINE = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


def extract_forest_nodes(forest: RandomForestRegressionModel) -> pa.ListArray:
    """Parse `toDebugString` into one NODE_TYPE list per tree.

    Spark prints each tree depth-first at full precision. The format is not a stable API, so
    this raises RuntimeError unless every node is matched.
    """
    matches = list(_NODE_LINE.finditer(forest.toDebugString))
    if len(matches) != forest.totalNumNodes:
        raise RuntimeError(
            "This version of Spark describes its trees in an unknown way"
        )
    match_iter = iter(matches)
    return pa.array(
        [_parse_subtree(match_iter, 0) for _ in range(forest.getNumTrees)],
        pa.list_(NODE_TYPE),
    )


def _parse_subtree(match_iter: Iterator[re.Match], node_index: int) -> list[dict]:
    feature, threshold, prediction = next(match_iter).groups()
    if prediction is not None:
        return [{"positive_share": float(prediction)}]
    left_nodes = _parse_subtree(match_iter, node_index + 1)
    right_nodes = _parse_subtree(match_iter, node_index + 1 + len(left_nodes))
    node = {
        "feature": int(feature),
        "threshold": float(threshold),
        "low_child": node_index + 1,
        "high_child": node_index + 1 + len(left_nodes),
    }
    return [node, *left_nodes, *right_nodes]
