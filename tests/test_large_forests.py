"""Tests that forests trained above the Spark ML row limit match its split rules and accuracy."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordergate.functions.draws import random_int_below, draw
from ordergate.layouts import LABEL, PRODUCT
from ordergate.model import binned_forest, training
from ordergate.model.binned_forest import BinnedExamples
from ordergate.model.training import ForestSettings, TrainingSet

SETTINGS = ForestSettings(max_depth=4, min_leaf_rows=40, trees=60)


@pytest.fixture(scope="module")
def lines(spark):
    """Return synthetic product lines with the true label probability in `chance`.

    `days_since_prior_order` has more distinct values than there are bins.
    """
    features = {
        field.name: random_int_below(draw(1, field.name, "id"), field.bounds[1]) + 1
        for field in PRODUCT.features
    }
    features["days_since_prior_order"] = (
        random_int_below(draw(1, "days", "id"), 3000) / 100
    )
    probability = 0.95 - F.col("days_since_prior_order") / 60 - F.col("aisle_id") / 400
    label = (
        random_int_below(draw(1, "label", "id"), 1000) < 1000 * F.col("chance")
    ).cast("int")
    features_df = spark.range(4000, numPartitions=2).withColumns(features)
    return features_df.withColumn("chance", probability).withColumn(LABEL, label)


def test_binned_forest_is_as_accurate_as_spark_ml(lines, monkeypatch):
    def mean_absolute_error(model):
        return lines.select(
            F.avg(F.abs(model.probability() - F.col("chance")))
        ).first()[0]

    training_set = TrainingSet.prepare(lines, PRODUCT, "id")
    spark_ml_mae = mean_absolute_error(training_set.fit(SETTINGS, "test"))
    monkeypatch.setattr(training, "MAX_SPARK_ML_EXAMPLES", 0)
    monkeypatch.setattr(
        TrainingSet, "fit_forest", lambda *_: pytest.fail("Given to Spark ML")
    )
    assert mean_absolute_error(training_set.fit(SETTINGS, "test")) == pytest.approx(
        spark_ml_mae, abs=0.015
    )


def test_split_thresholds_minimize_impurity_and_leaves_store_positive_rate(
    lines, monkeypatch
):
    monkeypatch.setattr(training, "MAX_SPARK_ML_EXAMPLES", 0)
    monkeypatch.setattr(training, "SHARE_PER_TREE", 1.0)
    floored_df = lines.withColumn(
        "days_since_prior_order", F.floor("days_since_prior_order")
    )
    train_df = floored_df.union(floored_df.where("id < 1000"))
    model = TrainingSet.prepare(train_df, PRODUCT, "id").fit(
        replace(SETTINGS, trees=3), "test"
    )
    samples = np.array(
        train_df.select(*model.scaler.standardized().values(), LABEL).collect()
    )

    def split_impurity(labels, is_high):
        child_labels = labels[is_high], labels[~is_high]
        if min(map(len, child_labels)) < SETTINGS.min_leaf_rows:
            return np.inf
        return sum(len(subset) * subset.var() for subset in child_labels)

    def verify_and_get_depth(tree, node_index, node_samples):
        node = tree[node_index]
        labels = node_samples[:, -1]
        if node["feature"] is None:
            assert len(labels) >= SETTINGS.min_leaf_rows
            assert node["positive_share"] == pytest.approx(labels.mean())
            return 0
        values = node_samples[:, node["feature"]]
        is_high = values > node["threshold"]
        min_impurity = min(
            split_impurity(labels, values > value) for value in np.unique(values)
        )
        assert split_impurity(labels, is_high) == pytest.approx(min_impurity)
        child_samples = {
            "low_child": node_samples[~is_high],
            "high_child": node_samples[is_high],
        }
        return 1 + max(
            verify_and_get_depth(tree, node[child], subset)
            for child, subset in child_samples.items()
        )

    assert [
        verify_and_get_depth(tree, 0, samples) for tree in model.nodes.to_pylist()
    ] == [4, 4, 4]


def test_deeper_forest_trains_only_new_levels_and_matches_fresh_fit(lines, monkeypatch):
    monkeypatch.setattr(training, "MAX_SPARK_ML_EXAMPLES", 0)
    original_find_splits = BinnedExamples._find_splits
    calls = []

    def spy_find_splits(*args):
        calls.append(args)
        return original_find_splits(*args)

    monkeypatch.setattr(BinnedExamples, "_find_splits", spy_find_splits)
    training_set = TrainingSet.prepare(lines, PRODUCT, "id")
    shallow_nodes, deep_nodes, refit_nodes = (
        training_set.fit(replace(SETTINGS, max_depth=depth), "test").nodes
        for depth in (2, 3, 2)
    )
    assert len(calls) == 3 and shallow_nodes.equals(refit_nodes)

    monkeypatch.setattr(binned_forest, "NODES_PER_JOB", 3)
    fresh_training_set = TrainingSet.prepare(lines.repartition(3), PRODUCT, "id")
    assert fresh_training_set.fit(replace(SETTINGS, max_depth=3), "test").nodes.equals(
        deep_nodes
    )
