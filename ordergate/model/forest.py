"""The fitted reorder model and its scoring logic."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordergate.layouts import LAYOUTS, Layout
from ordergate.model.scaler import Scaler
from ordergate.tasks.trees import Tree, predict_positive_probability

DECISION_THRESHOLD = 0.5
PROBABILITY_DIGITS = 4

# Cap the model size: the forest is sent to every executor, at 40 bytes per node.
MAX_NODES = 2_000_000

# Internal nodes set the first four fields and leaves only the last. Indices are 0-based.
NODE_TYPE = pa.struct(
    {
        "feature": pa.int32(),
        "threshold": pa.float64(),
        "low_child": pa.int32(),
        "high_child": pa.int32(),
        "positive_share": pa.float64(),
    }
)


def will_reorder(probability: Column) -> Column:
    """Apply the decision threshold. Always pass the unrounded probability."""
    return probability >= DECISION_THRESHOLD


@dataclass(eq=False)
class ReorderModel:
    """A scaler and a random forest. `nodes` holds one NODE_TYPE list per tree, root first.

    Raises ValueError if the features match no layout or the forest is invalid.
    """

    version: str
    scaler: Scaler
    nodes: pa.ListArray = field(repr=False)
    layout: Layout = field(init=False, repr=False)

    def __post_init__(self) -> None:
        features = self.scaler.features
        matching_layouts = [
            layout
            for layout in LAYOUTS.values()
            if set(layout.feature_names) == set(features)
        ]
        if not matching_layouts:
            raise ValueError(f"no layout has the features {list(features)}")
        if (
            not len(self.nodes)
            or self.nodes.null_count
            or len(self.nodes.flatten()) > MAX_NODES
        ):
            raise ValueError(
                f"a forest needs trees, with at most {MAX_NODES} nodes in all"
            )
        self.layout = matching_layouts[0]
        self._trees = [
            _build_validated_tree(tree.values, len(features)) for tree in self.nodes
        ]

    def probability(self) -> Column:
        """Return the unrounded reorder probability. Features must not be null or NaN."""
        trees, cache = self._trees, {}

        @F.arrow_udf("double")
        def forest(*features: pa.Array) -> pa.Array:
            matrix = np.column_stack(
                [col.to_numpy(zero_copy_only=False) for col in features]
            )
            return pa.array(predict_positive_probability(trees, matrix, cache))

        return forest(*self.scaler.standardized().values())

    def predict(
        self, df: DataFrame, prediction_col: str, only: Column | None = None
    ) -> DataFrame:
        """Add the rounded `probability` and `prediction_col`, null where `only` does not hold."""
        unrounded = (
            F.col("probability") if only is None else F.when(only, F.col("probability"))
        )
        return df.withColumn("probability", self.probability()).withColumns(
            {
                "probability": F.round(unrounded, PROBABILITY_DIGITS),
                prediction_col: will_reorder(unrounded),
            }
        )


def _build_validated_tree(nodes: pa.StructArray, num_features: int) -> Tree:
    node_fields = np.array(
        [np.asarray(nodes.field(name)) for name in NODE_TYPE.names], float
    )
    feature, threshold, low_child, high_child, positive_share = node_fields
    is_set = ~np.isnan(node_fields)
    is_leaf, num_nodes = is_set[-1], len(nodes)
    if not num_nodes or nodes.null_count or (is_set[:-1] == is_leaf).any():
        raise ValueError("a tree needs nodes, each either a leaf or an inner node")
    if (node_fields[[0, 2, 3, 4]] < 0).any() or (positive_share > 1).any():
        raise ValueError("positions must not be negative, and shares must lie in 0..1")
    if (feature >= num_features).any() or (
        np.fmax(low_child, high_child) >= num_nodes
    ).any():
        raise ValueError("a node points to a feature or a child that is not there")

    children = (
        np.where(is_leaf, np.arange(num_nodes), [low_child, high_child])
        .astype(np.intp)
        .T
    )
    frontier, depth = np.zeros(1, np.intp), 0
    while not is_leaf[frontier].all():
        frontier = np.unique(children[frontier])
        depth = depth + 1
        if depth > num_nodes:
            raise ValueError("a tree has a cycle")
    return Tree(
        np.nan_to_num(feature).astype(np.intp),
        threshold,
        children.ravel(),
        positive_share,
        depth,
    )
