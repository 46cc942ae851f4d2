"""Tests for model persistence, scoring, feature scaling and evaluation metrics."""

import random
from statistics import pstdev

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ordergate.jobs import training
from ordergate.layouts import PRODUCT, USER
from ordergate.model import metrics
from ordergate.model.forest import NODE_TYPE
from ordergate.model.scaler import standardize
from ordergate.sources.models import (
    ModelError,
    load_model,
    load_scaler,
    model_to_dataframe,
)
from tests.support import ORDERS_SCHEMA, create_df, collect_sorted_tuples

SPLIT_NODE = {"feature": 0, "threshold": 1.0, "low_child": 2, "high_child": 1}
STUMP = [SPLIT_NODE, {"positive_share": 1.0}, {"positive_share": 0.49998}]
LEAF = [{"positive_share": 0.5}]


def write_test_model(folder, trees=(STUMP, LEAF), **overrides):
    defaults = {
        "model_version": "test",
        "features": USER.feature_names[::-1],
        "means": [10.0, 0.0, 0.0],
        "scales": [5.0, 1.0, 1.0],
    }
    row = {name: [value] for name, value in (defaults | overrides).items()}
    row["trees"] = pa.array([list(trees)], pa.list_(pa.list_(NODE_TYPE)))
    pq.write_table(pa.table(row), folder / "model.parquet")
    return str(folder / "model.parquet")


def test_threshold_ties_go_to_low_child_and_decision_uses_unrounded_probability(
    spark, tmp_path
):
    features_df = create_df(
        spark, [(1, 2, 15.0), (1, 2, 15.5), (1, 2, None)], USER.feature_schema
    )
    scored_df = load_model(spark, write_test_model(tmp_path)).predict(
        features_df, "decision", USER.in_bounds()
    )
    assert collect_sorted_tuples(
        scored_df, "days_since_prior", "probability", "decision"
    ) == [
        (None, None, None),
        (15.0, 0.5, False),
        (15.5, 0.75, True),
    ]


@pytest.mark.parametrize(
    "fault",
    [
        {"trees": []},
        {"trees": [[]]},
        {"trees": [None]},
        {"trees": [[None]]},
        {"trees": [[SPLIT_NODE]]},
        {"trees": [[SPLIT_NODE, SPLIT_NODE, *LEAF]]},
        {"trees": [[SPLIT_NODE | {"feature": 3}, *LEAF, *LEAF]]},
        {"trees": [[SPLIT_NODE | {"low_child": -1}, *LEAF, *LEAF]]},
        {"trees": [[SPLIT_NODE | {"threshold": None}, *LEAF, *LEAF]]},
        {"trees": [[{"positive_share": 1.5}]]},
        {"scales": [0.0, 1.0, 1.0]},
        {"means": [0.0, None, 1.0]},
        {"means": [0.0]},
        {"features": ["a", "b", "c"]},
    ],
    ids=str,
)
def test_load_model_rejects_malformed_model(spark, tmp_path, fault):
    with pytest.raises(ModelError, match="malformed"):
        load_model(spark, write_test_model(tmp_path, **fault))


def test_load_model_rejects_missing_or_incompatible_model(spark, tmp_path):
    with pytest.raises(ModelError, match="no model"):
        load_model(spark, str(tmp_path / "nowhere"))
    with pytest.raises(ModelError, match="v9"):
        load_model(spark, write_test_model(tmp_path), "v9")
    with pytest.raises(ModelError, match="product features"):
        load_model(spark, write_test_model(tmp_path), layout=PRODUCT)


def test_model_round_trips_through_parquet(spark, tmp_path, product):
    model_to_dataframe(spark, product).write.parquet(str(tmp_path / "model"))
    loaded = load_model(spark, str(tmp_path / "model"))
    assert (loaded.version, loaded.scaler) == (product.version, product.scaler)
    assert loaded.nodes.equals(product.nodes)


def test_saved_scaler_uses_population_statistics_of_valid_rows(spark, tmp_path):
    rows = [(day, 1, day, 2 * day, 0.1, 1) for day in (1, 2, 3, 4)] + [
        (9, 1, 6, 0, 0.1, 2)
    ]
    result = training.fit_scaler(
        create_df(spark, rows, ORDERS_SCHEMA), str(tmp_path), USER
    )
    scaler = load_scaler(spark, result.run.path("scaler"))
    assert scaler.features == tuple(USER.feature_names)
    assert scaler.means == pytest.approx((2.5, 5, 0.1))
    assert scaler.scales == pytest.approx(
        (pstdev([1, 2, 3, 4]), pstdev([2, 4, 6, 8]), 1)
    )


def test_standardize_returns_no_rows_for_empty_input(spark):
    assert (
        standardize(create_df(spark, [], ORDERS_SCHEMA), USER.feature_names).count()
        == 0
    )


def compute_quality_metrics(spark, rows):
    scored_df = create_df(spark, rows, "probability double, reordered int")
    return metrics.quality(metrics.count_labels(scored_df, "probability")).first()


def test_roc_auc_matches_pairwise_computation(spark):
    rng = random.Random(5)
    scores = [
        0.0,
        1.0,
        0.5,
        0.5 + 1e-12,
        0.5 + 1e-9,
        *(rng.random() for _ in range(40)),
    ]
    rows = [(rng.choice(scores), rng.randrange(2)) for _ in range(400)]
    pairs = [
        (pos, neg)
        for pos, label in rows
        if label
        for neg, other_label in rows
        if not other_label
    ]
    u_statistic = sum((pos > neg) + (pos == neg) / 2 for pos, neg in pairs)
    assert compute_quality_metrics(spark, rows).roc_auc == u_statistic / len(pairs)


def test_metrics_handle_single_class_and_empty_input(spark):
    single_class_metrics = compute_quality_metrics(spark, [(0.9, 1), (0.1, 1)])
    assert (single_class_metrics.accuracy, single_class_metrics.roc_auc) == (0.5, None)
    assert tuple(compute_quality_metrics(spark, [])) == (0, 0, None, None, None, None)
    empty_df = create_df(
        spark, [], "probability double, positives bigint, negatives bigint"
    )
    assert (
        collect_sorted_tuples(metrics.class_report(empty_df).drop("class_name"))
        == [(0, 0, 0, 0)] * 4
    )
