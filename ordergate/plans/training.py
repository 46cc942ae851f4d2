"""Queries that prepare the labelled data sets and train models on them."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergate.functions.logic import named, make_struct, unpivot
from ordergate.jobs import training
from ordergate.layouts import LABEL, PRODUCT, USER, Layout
from ordergate.model import labelled
from ordergate.model.forest import will_reorder
from ordergate.model.scaler import standardize
from ordergate.model.training import DEEP_FOREST, SHALLOW_FOREST
from ordergate.operators.frames import repartition_small_scan
from ordergate.plans.models import DATA_SETS
from ordergate.session import run_concurrently, unique_work_folder
from ordergate.sources.models import load_model
from ordergate.sources.tables import read_raw_files, read_table


def _describe_data_sets(
    spark: SparkSession,
    data_dir: str,
    describe: Callable[[DataFrame, Layout], DataFrame],
) -> DataFrame:
    def describe_table(layout: Layout, table_name: str) -> DataFrame:
        summary_df = describe(read_table(spark, data_dir, table_name), layout)
        return summary_df.select(F.lit(table_name).alias("data_set"), "*")

    summaries = run_concurrently(
        spark, *(partial(describe_table, *data_set) for data_set in DATA_SETS.items())
    )
    return reduce(DataFrame.union, summaries)


def training_data_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total and unusable row counts and the reorder rate of each labelled data set."""
    return _describe_data_sets(spark, data_dir, labelled.summarize)


def fit_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a scaler for each labelled data set, and return the per-feature statistics."""

    def fit(df: DataFrame, layout: Layout) -> DataFrame:
        return training.fit_scaler(
            df, unique_work_folder(spark, "scaler"), layout
        ).table("scaler")

    return _describe_data_sets(spark, data_dir, fit)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usable orders as a standardised feature matrix with labels."""
    usable_df = labelled.filter_usable_rows(
        read_table(spark, data_dir, "user_orders"), USER
    )
    scaled_df = standardize(usable_df, USER.feature_names).select(
        "row_no", *USER.feature_names, LABEL
    )
    return scaled_df.toDF("row_no", "z_dow", "z_hour", "z_days", LABEL)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save usable product lines as training and validation sets, and return each row's split."""
    lines_df = read_table(spark, data_dir, "product_lines")
    result = training.split_dataset(
        lines_df, unique_work_folder(spark, "split"), PRODUCT
    )
    return result.table("rows").select("line_id", LABEL, "split")


def _with_predicted_label(predictions_df: DataFrame) -> DataFrame:
    return predictions_df.withColumn("predicted", will_reorder(F.col("probability")))


def _train(
    spark: SparkSession, data_dir: str, config: training.TrainingConfig
) -> DataFrame:
    df = read_table(spark, data_dir, DATA_SETS[config.layout])
    result = training.train(df, unique_work_folder(spark, "model"), config)
    return _with_predicted_label(result.table("predictions"))


def train_user_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save the user-level model, and return predictions for usable orders."""
    return _train(spark, data_dir, training.USER_TRAINING_CONFIG)


def train_product_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save the product-level model, and return predictions for usable lines."""
    return _train(spark, data_dir, training.PRODUCT_TRAINING_CONFIG)


def cross_validate_forests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the shallow and deep forests (3 folds) and return held-out probabilities."""
    orders_df = read_table(spark, data_dir, "user_orders")
    forest_configs = {"shallow": SHALLOW_FOREST, "deep": DEEP_FOREST}
    result = training.cross_validate(
        orders_df, unique_work_folder(spark, "folds"), forest_configs
    )
    return result.table("predictions")


def tune_forest_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the product model's tree depth, save the best model and return one row per trial."""
    lines_df = read_table(spark, data_dir, "product_lines")
    report = training.tune_depth(lines_df, unique_work_folder(spark, "tuning")).report
    trials = (
        make_struct(
            round_no=F.lit(round_no),
            max_depth=F.lit(trial["max_depth"]),
            train_rows=F.lit(report["train_rows"]).cast("bigint"),
            validation_rows=F.lit(report["validation_rows"]).cast("bigint"),
            roc_auc=F.lit(trial["roc_auc"]).cast("double"),
            chosen=F.lit(trial["max_depth"] == report["chosen_depth"]),
        )
        for round_no, trial in enumerate(report["trials"], start=1)
    )
    return spark.range(1, numPartitions=1).select(unpivot(trials))


def retrain_on_ingested_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the raw rows that pass validation, reload the saved model and score the orders."""
    raw_files = read_raw_files(spark, data_dir)
    result = training.train_on_valid_rows(raw_files, unique_work_folder(spark, "model"))
    columns = named(
        training_rows=F.lit(result.report["train_rows"]).cast("bigint"),
        probability=load_model(spark, result.model_path).probability(),
    )
    orders_df = repartition_small_scan(
        read_table(spark, data_dir, "user_orders"), "row_no"
    )
    return _with_predicted_label(
        orders_df.where(USER.in_bounds()).select("row_no", *columns)
    )
