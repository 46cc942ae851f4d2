"""Train a reorder model with Spark ML, or with the binned trainer for large datasets."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordergate.functions.draws import DEFAULT_SEED, random_int_below, draw
from ordergate.layouts import LABEL, Layout
from ordergate.model.binned_forest import BinnedExamples
from ordergate.model.forest import ReorderModel
from ordergate.model.grown_forest import extract_forest_nodes
from ordergate.model.scaler import Scaler
from ordergate.session import freeze

# By default, identical rows are aggregated into at most this many weighted examples.
NUM_BAGS = 8
# Each tree samples, without replacement, the fraction of examples a bootstrap would cover. With
# replacement, Spark would count a row sampled twice as two rows toward the leaf size.
SHARE_PER_TREE = 1 - 1 / math.e
# Enough bins to distinguish all 134 aisles.
MAX_BINS = 134
# Each training task shuffles one histogram per tree node regardless of its partition size, so
# the task count scales as sqrt(example_count / EXAMPLES_PER_UNIT).
EXAMPLES_PER_UNIT = 2_000
# Spark ML uses over 1 KB of memory per example with 100 trees, so cap its input size.
MAX_SPARK_ML_EXAMPLES = 200_000


@dataclass(frozen=True)
class ForestSettings:
    max_depth: int
    min_leaf_rows: int
    trees: int = 100
    seed: int = DEFAULT_SEED
    # See `TrainingSet`; with None, each row is sampled individually.
    bags: int | None = NUM_BAGS


SHALLOW_FOREST = ForestSettings(max_depth=6, min_leaf_rows=5)
DEEP_FOREST = ForestSettings(max_depth=8, min_leaf_rows=10)


@dataclass(frozen=True)
class TrainingSet:
    """Standardized, weighted training examples that can be reused across fits.

    Features have low cardinality, so large datasets are mostly duplicates. Identical rows are
    hashed into a few buckets (bags), each sampled as one weighted example. Training cost
    therefore scales with the number of distinct rows rather than the total row count.
    """

    weighted: DataFrame
    scaler: Scaler
    rows: int
    example_count: int

    @classmethod
    def prepare(
        cls, rows: DataFrame, layout: Layout, *row_id: str, bags: int | None = NUM_BAGS
    ) -> TrainingSet:
        """Aggregate usable rows into up to `bags` examples per distinct row (one per row if None).

        The result does not depend on row order, partitioning or cluster size.
        """
        features = layout.feature_names
        group_cols = [*features, LABEL, "bag"]
        row_hash = draw(DEFAULT_SEED, "bag", *row_id)
        bucketed_df = rows.withColumn(
            "bag", row_hash if bags is None else random_int_below(row_hash, bags)
        )
        weighted_df = freeze(
            bucketed_df.groupBy(*group_cols).agg(F.count("*").alias("weight"))
        )
        totals_df = weighted_df.agg(
            F.count("*"), F.sum("weight"), *Scaler.sums(features, "weight")
        )
        num_examples, num_rows, *sums = totals_df.first()
        if not num_rows:
            raise ValueError("There are no usable rows to learn from")
        return cls(
            weighted_df,
            Scaler.from_sums(features, num_rows, sums),
            num_rows,
            num_examples,
        )

    @cached_property
    def examples(self) -> DataFrame:
        """The examples in Spark ML format: feature vector, label and weight."""
        keys = self.weighted.drop("weight").columns
        num_partitions = math.ceil(math.sqrt(self.example_count / EXAMPLES_PER_UNIT))
        sorted_df = self.weighted.repartition(
            num_partitions, F.xxhash64(*keys)
        ).sortWithinPartitions(*keys)
        assembler = VectorAssembler(
            inputCols=list(self.scaler.features), outputCol="features"
        )
        assembled_df = assembler.transform(
            sorted_df.withColumns(self.scaler.standardized())
        )
        return freeze(assembled_df.select("features", LABEL, "weight"))

    @cached_property
    def _binned(self) -> BinnedExamples:
        features = [col.cast("double") for col in self.scaler.standardized().values()]
        return BinnedExamples(
            self.weighted, self.example_count, features, MAX_BINS, SHARE_PER_TREE
        )

    def fit(self, settings: ForestSettings, version: str) -> ReorderModel:
        """Fit on all examples. The example count selects the backend; the algorithm is the same."""
        if self.example_count <= MAX_SPARK_ML_EXAMPLES:
            nodes = extract_forest_nodes(self.fit_forest(settings))
        else:
            nodes = self._binned.grow(
                settings.trees,
                settings.max_depth,
                settings.min_leaf_rows,
                settings.seed,
            )
        return ReorderModel(version, self.scaler, nodes)

    def fit_forest(self, settings: ForestSettings) -> RandomForestRegressionModel:
        """Fit a Spark ML regression forest on the 0/1 label.

        The label's variance is half its Gini impurity, so the splits match a classifier's and
        each leaf predicts its reorder rate. Spark's classifier would merge leaves that predict
        the same class, giving coarser probabilities.
        """
        # Express the minimum leaf size as a weight fraction, minus half a row for rounding error.
        min_weight_fraction = (settings.min_leaf_rows - 0.5) / self.rows
        can_split = min_weight_fraction < 0.5
        return RandomForestRegressor(
            labelCol=LABEL,
            weightCol="weight",
            numTrees=settings.trees,
            maxDepth=settings.max_depth if can_split else 0,
            minWeightFractionPerNode=min_weight_fraction if can_split else 0.0,
            featureSubsetStrategy=str(math.isqrt(len(self.scaler.features))),
            bootstrap=False,
            subsamplingRate=SHARE_PER_TREE,
            maxBins=MAX_BINS,
            cacheNodeIds=True,
            seed=settings.seed,
        ).fit(self.examples)
