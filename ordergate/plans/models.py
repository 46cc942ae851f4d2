"""Queries that apply the models in `saved_models` to the labeled datasets."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergate.jobs.scoring import export_scored
from ordergate.jobs.training import METRIC_DIGITS
from ordergate.layouts import PRODUCT, USER, Layout
from ordergate.model import metrics
from ordergate.model.forest import ReorderModel
from ordergate.model.importance import permutation_importance
from ordergate.operators.frames import repartition_small_scan
from ordergate.session import run_concurrently, unique_work_folder
from ordergate.sources import models
from ordergate.sources.tables import read_table, table_path

# The labeled dataset for each layout.
DATA_SETS = {USER: "user_orders", PRODUCT: "product_lines"}


def _load_saved_model(
    spark: SparkSession, data_dir: str, version: str, layout: Layout | None = None
) -> ReorderModel:
    return models.load_model(
        spark, table_path(data_dir, "saved_models"), version, layout
    )


def live_model(spark: SparkSession, data_dir: str) -> ReorderModel:
    return _load_saved_model(spark, data_dir, models.LIVE_VERSION, USER)


def candidate_model(spark: SparkSession, data_dir: str) -> ReorderModel:
    return _load_saved_model(spark, data_dir, models.CANDIDATE_VERSION, USER)


def product_model(spark: SparkSession, data_dir: str) -> ReorderModel:
    return _load_saved_model(spark, data_dir, models.PRODUCT_VERSION, PRODUCT)


def _compute_score_counts(
    spark: SparkSession, data_dir: str, model: ReorderModel
) -> DataFrame:
    return metrics.scored_label_counts(
        read_table(spark, data_dir, DATA_SETS[model.layout]), model
    )


def score_product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all product lines with their predictions, which are null for invalid features."""
    lines_df = repartition_small_scan(
        read_table(spark, data_dir, "product_lines"), "line_id"
    )
    scored_df = export_scored(
        lines_df, product_model(spark, data_dir), unique_work_folder(spark, "scored")
    )
    return scored_df.select("line_id", "file_name", "probability", "predicted")


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy and exact ROC-AUC of each saved model on its labeled dataset."""

    def evaluate(model: ReorderModel) -> DataFrame:
        return metrics.quality(_compute_score_counts(spark, data_dir, model)).select(
            F.lit(DATA_SETS[model.layout]).alias("data_set"),
            "rows_used",
            "correct",
            *(
                F.round(name, METRIC_DIGITS).alias(name)
                for name in ("accuracy", "roc_auc")
            ),
        )

    return _evaluate_saved_models(spark, data_dir, evaluate)


def _evaluate_saved_models(
    spark: SparkSession, data_dir: str, metric_fn: Callable[[ReorderModel], DataFrame]
) -> DataFrame:
    def evaluate_version(version: str) -> DataFrame:
        metrics_df = metric_fn(_load_saved_model(spark, data_dir, version))
        return metrics_df.select(F.lit(version).alias("model_version"), "*")

    versions = models.list_model_versions(spark, table_path(data_dir, "saved_models"))
    if not versions:
        raise models.ModelError("There is no saved model to evaluate")
    return reduce(
        DataFrame.union,
        run_concurrently(spark, *(partial(evaluate_version, v) for v in versions)),
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the product model's per-class precision, recall, F1 and support, with averages."""
    return metrics.class_report(
        _compute_score_counts(spark, data_dir, product_model(spark, data_dir))
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live model's true and false positive rates at each decision threshold."""
    return metrics.roc_curve(
        _compute_score_counts(spark, data_dir, live_model(spark, data_dir))
    )


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the live and candidate models' predictions on the labeled orders."""
    live = live_model(spark, data_dir)
    candidate = candidate_model(spark, data_dir)
    return metrics.compare_models(
        read_table(spark, data_dir, "user_orders"), live, candidate
    )


def model_quality_by_aisle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the product model by department and aisle; aisle 0 is the department rollup."""
    group_columns = ["department_id", "aisle_id"]
    score_counts_df = _compute_score_counts(
        spark, data_dir, product_model(spark, data_dir)
    )
    with_rollup_df = score_counts_df.withColumn(
        "aisle_id", F.explode(F.array("aisle_id", F.lit(0)))
    )
    return metrics.quality(with_rollup_df, group_columns).drop("correct")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's permutation feature importance as the drop in ROC-AUC."""

    def compute_importance(model: ReorderModel) -> DataFrame:
        return permutation_importance(
            read_table(spark, data_dir, DATA_SETS[model.layout]), model
        )

    return _evaluate_saved_models(spark, data_dir, compute_importance)
