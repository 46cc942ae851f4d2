"""Tests for data splitting and model training, checking split sizes and holdout performance."""

import json
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordergate.functions.draws import DEFAULT_SEED, draw
from ordergate.jobs import training
from ordergate.layouts import LABEL, PRODUCT, USER
from ordergate.model import metrics, splits
from ordergate.model.forest import ReorderModel
from ordergate.model.grown_forest import extract_forest_nodes
from ordergate.model.importance import permutation_importance
from ordergate.model.labelled import filter_usable_rows
from ordergate.model.training import (
    DEEP_FOREST,
    SHALLOW_FOREST,
    ForestSettings,
    TrainingSet,
)
from ordergate.plans import training as queries
from ordergate.plans.ingestion_sql import GOOD_ROWS
from ordergate.plans.models import DATA_SETS, feature_importance
from ordergate.plans.shared_sql import number
from ordergate.sources.models import load_model
from ordergate.sources.tables import read_table
from tests.support import (
    ORDERS_SCHEMA,
    assert_near_expectation,
    create_df,
    run_sql,
    collect_sorted_tuples,
)

# Maximum allowed drop in ROC-AUC for a new model relative to the saved model.
AUC_MARGIN = 0.03


def create_labelled_df(spark, num_negatives, num_positives):
    return spark.range(num_negatives + num_positives).withColumn(
        LABEL, (F.col("id") >= num_negatives).cast("int")
    )


def read_usable_rows(spark, data_dir, layout):
    return filter_usable_rows(read_table(spark, data_dir, DATA_SETS[layout]), layout)


def roc_auc(df, probability):
    scored_df = df.withColumn("probability", probability)
    return (
        metrics.quality(metrics.count_labels(scored_df, "probability")).first().roc_auc
    )


def depth_of(tree, position=0):
    node = tree[position]
    if node["feature"] is None:
        return 0
    return 1 + max(depth_of(tree, node[child]) for child in ("low_child", "high_child"))


@pytest.mark.parametrize("sizes", [(1003, 58), (2, 3), (0, 1)], ids=str)
@pytest.mark.parametrize("bucket_shift", [48, 62])
def test_stratified_split_holds_out_20_percent_per_label(
    spark, monkeypatch, sizes, bucket_shift
):
    monkeypatch.setattr(splits, "_BUCKET_SHIFT", bucket_shift)
    df = create_labelled_df(spark, *sizes)
    split_rows = collect_sorted_tuples(splits.stratified_split(df, "id"))
    validation_counts = Counter(
        label for _, label, split in split_rows if split == "validation"
    )
    assert [validation_counts[0], validation_counts[1]] == [
        round(size / 5) for size in sizes
    ]
    assert split_rows == collect_sorted_tuples(
        splits.stratified_split(df.repartition(3), "id")
    )


@pytest.mark.parametrize("sizes", [(1001, 50), (4, 4), (5, 4), (1, 1)], ids=str)
def test_fold_sizes_differ_by_at_most_one_row(spark, sizes):
    fold_sizes = Counter(
        collect_sorted_tuples(
            splits.stratified_folds(create_labelled_df(spark, *sizes), "id", 3).drop(
                "id"
            )
        )
    )
    for labels in ([0], [1], [0, 1]):
        counts = [
            sum(fold_sizes[label, fold] for label in labels) for fold in (1, 2, 3)
        ]
        assert sum(counts) == sum(sizes[label] for label in labels)
        assert max(counts) - min(counts) <= 1


@pytest.mark.parametrize("bucket_shift", [48, 62])
def test_stratified_split_matches_global_sort(spark, monkeypatch, bucket_shift):
    monkeypatch.setattr(splits, "_BUCKET_SHIFT", bucket_shift)
    df = create_labelled_df(spark, 500, 0)
    shuffled_rows = collect_sorted_tuples(
        df.select(draw(DEFAULT_SEED, "split", "id"), "id")
    )
    validation_df = splits.stratified_split(df, "id").where("split = 'validation'")
    assert collect_sorted_tuples(validation_df, "id") == sorted(
        (row_id,) for _, row_id in shuffled_rows[:100]
    )


def test_stratified_split_query_is_not_biased_by_row_order(spark, shop_dir):
    split_rows = collect_sorted_tuples(queries.stratified_split(spark, shop_dir))
    assert [row[:2] for row in split_rows] == collect_sorted_tuples(
        read_usable_rows(spark, shop_dir, PRODUCT), "line_id", LABEL
    )
    for label in (0, 1):
        assignments = [
            split for _, row_label, split in split_rows if row_label == label
        ]
        first_half = assignments[: len(assignments) // 2]
        assert assignments.count("validation") == round(len(assignments) / 5)
        assert_near_expectation(first_half.count("validation"), [0.2] * len(first_half))


def test_extracted_trees_match_spark_ml_predictions(spark):
    rows = [(i, 1, i % 7, i % 24, i % 31, int(i % 31 < i % 17)) for i in range(999)]
    df = create_df(spark, rows, ORDERS_SCHEMA)
    training_set = TrainingSet.prepare(df, USER, "row_no")
    forest = training_set.fit_forest(
        ForestSettings(max_depth=5, min_leaf_rows=5, trees=7)
    )
    model = ReorderModel("test", training_set.scaler, extract_forest_nodes(forest))
    expected = collect_sorted_tuples(
        forest.transform(training_set.examples), "prediction"
    )
    assert len(set(expected)) > 20
    np.testing.assert_allclose(
        collect_sorted_tuples(df.select(model.probability())), expected, atol=1e-12
    )


def write_noise_dataset(spark, data_dir, layout, num_rows):
    """Write and return a dataset whose labels are independent of its features."""
    feature_cols = {
        field.name: (
            F.pmod(draw(1, field.name, "id"), F.lit(field.bounds[1])) + 1
        ).cast(field.sql_type)
        for field in layout.features
    }
    df = spark.range(num_rows).withColumns(
        {**feature_cols, LABEL: (F.col("id") % 2).cast("int")}
    )
    df.withColumnRenamed("id", layout.row_id).write.parquet(
        f"{data_dir}/{DATA_SETS[layout]}.parquet"
    )
    return read_table(spark, data_dir, DATA_SETS[layout])


def test_forest_respects_min_leaf_rows(spark, tmp_path):
    df = write_noise_dataset(spark, tmp_path, USER, 600)
    training_set = TrainingSet.prepare(df, USER, "row_no", bags=None)
    forest = training_set.fit_forest(
        ForestSettings(max_depth=12, min_leaf_rows=10, trees=30)
    )
    predictions = forest.setLeafCol("leaves").transform(training_set.examples).collect()
    leaf_sizes = Counter(leaf for row in predictions for leaf in enumerate(row.leaves))
    assert len(leaf_sizes) > 300 and min(leaf_sizes.values()) >= 10


def test_cross_validation_has_no_leakage_between_folds(spark, tmp_path):
    write_noise_dataset(spark, tmp_path, USER, 600)
    predictions_df = queries.cross_validate_forests(spark, str(tmp_path))
    assert all(
        roc_auc(predictions_df, F.col(f"{name}_probability")) < 0.58
        for name in ("shallow", "deep")
    )


def test_product_model_is_fitted_on_training_split_only(spark, tmp_path):
    write_noise_dataset(spark, tmp_path, PRODUCT, 1000)
    predictions_df = queries.train_product_model(spark, str(tmp_path))
    assert roc_auc(predictions_df.where("split = 'train'"), F.col("probability")) > 0.75
    assert (
        roc_auc(predictions_df.where("split = 'validation'"), F.col("probability"))
        < 0.62
    )


def test_early_stopping_skips_deeper_forests(spark, tmp_path, monkeypatch):
    original_fit = TrainingSet.fit_forest
    fitted_depths = []

    def fit_forest_spy(training_set, settings):
        fitted_depths.append(settings.max_depth)
        return original_fit(training_set, settings)

    monkeypatch.setattr(TrainingSet, "fit_forest", fit_forest_spy)
    write_noise_dataset(spark, tmp_path, PRODUCT, 1000)
    trials = queries.tune_forest_depth(spark, str(tmp_path)).collect()
    assert [(row.round_no, row.max_depth) for row in trials] == [
        (d // 2, d) for d in fitted_depths
    ]
    assert fitted_depths == [2, 4, 6, 8][: len(fitted_depths)]
    assert [row for row in trials if row.chosen] == [
        max(trials, key=lambda row: row.roc_auc)
    ]


def test_duplicate_rows_are_weighted_by_count(spark):
    is_even = F.col("id") % 2 == 0
    hash_bucket = F.pmod(F.xxhash64("id"), F.lit(10))
    df = spark.range(20_000).withColumns(
        {name: F.when(is_even, 1).otherwise(5) for name in USER.feature_names}
        | {LABEL: (hash_bucket < F.when(is_even, 8).otherwise(3)).cast("int")}
    )
    model = TrainingSet.prepare(df, USER, "id").fit(SHALLOW_FOREST, "test")
    probabilities = dict(
        df.select("order_dow", model.probability()).distinct().collect()
    )
    assert probabilities == pytest.approx({1: 0.8, 5: 0.3}, abs=0.04)


@pytest.mark.parametrize(
    ("recipe", "saved"),
    [
        (training.USER_TRAINING_CONFIG, "live"),
        (training.PRODUCT_TRAINING_CONFIG, "product"),
    ],
)
def test_new_model_meets_saved_model_auc_baseline(
    spark, shop_dir, tmp_path, request, recipe, saved
):
    layout = recipe.layout
    df = read_table(spark, shop_dir, DATA_SETS[layout])
    result = training.train(df, str(tmp_path), recipe)
    model = load_model(spark, result.model_path)
    report = result.report
    trees = model.nodes.to_pylist()
    assert (model.version, len(trees)) == (recipe.version, 100)
    assert max(map(depth_of, trees)) == recipe.settings.max_depth

    scored_df = result.table("predictions").join(df, [layout.row_id, LABEL])
    assert scored_df.where(F.col("probability") != model.probability()).count() == 0
    train_df = scored_df.where("split = 'train'")
    validation_df = scored_df.where("split = 'validation'")
    means = train_df.agg(*map(F.avg, layout.feature_names)).first()
    assert model.scaler.means == pytest.approx(tuple(means))
    assert report["roc_auc"] == round(roc_auc(validation_df, F.col("probability")), 4)
    baseline_auc = roc_auc(validation_df, request.getfixturevalue(saved).probability())
    assert report["roc_auc"] >= baseline_auc - AUC_MARGIN

    row_counts = (
        report[name] for name in ("train_rows", "validation_rows", "rows_left_out")
    )
    assert sum(row_counts) == report["rows_total"] == df.count()
    assert (
        json.loads(Path(result.run.path("summary.json")).read_text()).items()
        >= report.items()
    )


def test_edge_case_orders_each_get_one_prediction_determined_by_features(
    spark, awkward_dir
):
    orders_df = read_usable_rows(spark, awkward_dir, USER)
    predictions_df = queries.train_user_model(spark, awkward_dir)
    assert collect_sorted_tuples(
        predictions_df, "row_no", LABEL
    ) == collect_sorted_tuples(orders_df, "row_no", LABEL)
    assert all(
        row.predicted == (row.probability >= 0.5) for row in predictions_df.collect()
    )
    scored_rows = collect_sorted_tuples(
        predictions_df.join(orders_df, "row_no"), *USER.feature_names, "probability"
    )
    assert len(set(scored_rows)) == len({row[:-1] for row in scored_rows})


def test_training_on_small_single_class_dataset_reports_no_roc_auc(spark, tmp_path):
    df = create_df(spark, [(i, 1, i, 2, 3.0, 1) for i in range(5)], ORDERS_SCHEMA)
    report = training.train(df, str(tmp_path)).report
    assert (report["accuracy"], report["roc_auc"]) == (1.0, None)


def test_training_fails_fast_on_missing_columns_or_empty_input(spark, tmp_path):
    empty_df = create_df(spark, [], ORDERS_SCHEMA)
    with pytest.raises(ValueError, match="Missing columns: order_dow, reordered"):
        training.train(empty_df.drop("order_dow", LABEL), str(tmp_path))
    with pytest.raises(ValueError, match="no usable rows"):
        training.train(empty_df, str(tmp_path))


def test_cross_validation_scores_all_rows_and_selects_best_setting(
    spark, shop_dir, tmp_path, live
):
    df = read_usable_rows(spark, shop_dir, USER)
    settings = {"shallow": SHALLOW_FOREST, "deep": DEEP_FOREST}
    result = training.cross_validate(df, str(tmp_path), settings)
    predictions_df = result.table("predictions")
    report = result.report
    assert collect_sorted_tuples(predictions_df, "row_no") == collect_sorted_tuples(
        df, "row_no"
    )
    min_auc = roc_auc(df, live.probability()) - AUC_MARGIN
    assert all(
        roc_auc(predictions_df, F.col(f"{name}_probability")) >= min_auc
        for name in settings
    )
    assert len(report["scores"]) == 6
    assert report["mean_roc_auc"][report["best_setting"]] == max(
        report["mean_roc_auc"].values()
    )


def test_tuning_stops_below_min_gain_and_saves_best_model(
    spark, shop_dir, tmp_path, product
):
    df = read_usable_rows(spark, shop_dir, PRODUCT)
    result = training.tune_depth(df, str(tmp_path))
    auc_by_depth = {
        trial["max_depth"]: trial["roc_auc"] for trial in result.report["trials"]
    }
    *earlier_gains, last_gain = np.diff(list(auc_by_depth.values()))
    assert all(gain >= 0.002 for gain in earlier_gains)
    assert last_gain < 0.002 or max(auc_by_depth) == 10

    best_depth = result.report["chosen_depth"]
    validation_df = result.table(f"predictions/max_depth={best_depth}").join(
        df, ["line_id", LABEL]
    )
    tuned_auc = roc_auc(
        validation_df, load_model(spark, result.model_path).probability()
    )
    assert tuned_auc == auc_by_depth[best_depth] == max(auc_by_depth.values())
    assert tuned_auc >= roc_auc(validation_df, product.probability()) - AUC_MARGIN


def test_model_retrained_on_ingested_rows_meets_auc_baseline(spark, shop_dir, live):
    predictions_df = queries.retrain_on_ingested_rows(spark, shop_dir)
    valid_rows = run_sql(
        f"FROM ({GOOD_ROWS}) WHERE {number('reordered')} IN (0, 1)", shop_dir
    )
    assert predictions_df.first().training_rows == valid_rows.num_rows
    scored_df = predictions_df.join(read_usable_rows(spark, shop_dir, USER), "row_no")
    assert (
        roc_auc(scored_df, F.col("probability"))
        >= roc_auc(scored_df, live.probability()) - AUC_MARGIN
    )


def test_permutation_importance_matches_in_memory_reference(spark, shop_dir, live):
    df = read_usable_rows(spark, shop_dir, USER)
    importances = feature_importance(spark, shop_dir).collect()
    assert len(importances) == 12
    pdf = df.toPandas()
    live_importances = [row for row in importances if row.model_version == live.version]
    tolerance = 2 / pdf[LABEL].value_counts().min() ** 0.5
    baseline_auc = roc_auc(df, live.probability())
    for row in live_importances:
        permuted_pdf = pdf.assign(
            **{row.feature: np.random.default_rng(0).permutation(pdf[row.feature])}
        )
        permuted_auc = roc_auc(
            spark.createDataFrame(permuted_pdf[[*USER.feature_names, LABEL]]),
            live.probability(),
        )
        assert (row.rows_used, row.roc_auc) == (len(pdf), pytest.approx(baseline_auc))
        assert row.importance == pytest.approx(
            baseline_auc - permuted_auc, abs=tolerance
        )
    assert sorted(row[1:] for row in live_importances) == collect_sorted_tuples(
        permutation_importance(df.repartition(3), live)
    )
