"""Train, evaluate and save reorder models.

Each job creates one run under its output folder, containing its report as `summary.json`, its
`predictions` and its `model`. Earlier models are never overwritten.
"""

from __future__ import annotations

import logging
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from statistics import fmean
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordergate.functions.logic import make_struct, unpivot
from ordergate.functions.numbers import number
from ordergate.layouts import LABEL, PRODUCT, USER, Layout
from ordergate.model import labelled, metrics
from ordergate.model.forest import ReorderModel
from ordergate.model.scaler import feature_statistics
from ordergate.model.splits import stratified_folds, stratified_split
from ordergate.model.training import (
    DEEP_FOREST,
    SHALLOW_FOREST,
    ForestSettings,
    TrainingSet,
)
from ordergate.operators.frames import repartition_small_scan
from ordergate.operators.parsing import parse_lines
from ordergate.operators.validation import good_rows
from ordergate.session import run_concurrently
from ordergate.sources.csv_files import CsvLines
from ordergate.sources.models import (
    LIVE_VERSION,
    PRODUCT_VERSION,
    load_model,
    model_to_dataframe,
)
from ordergate.sources.store import Run, RunStore

logger = logging.getLogger(__name__)

METRIC_DIGITS = 4
TUNING_DEPTHS = (2, 4, 6, 8, 10)
MIN_AUC_GAIN = 0.002


@dataclass(frozen=True)
class TrainingConfig:
    layout: Layout
    settings: ForestSettings
    version: str

    def examples(self, df: DataFrame, *id_cols: str) -> TrainingSet:
        return TrainingSet.prepare(df, self.layout, *id_cols, bags=self.settings.bags)


USER_TRAINING_CONFIG = TrainingConfig(USER, SHALLOW_FOREST, LIVE_VERSION)
PRODUCT_TRAINING_CONFIG = TrainingConfig(PRODUCT, DEEP_FOREST, PRODUCT_VERSION)


@dataclass(frozen=True)
class Outcome:
    """Result of a completed job: the run that holds its outputs, and its report."""

    run: Run
    report: dict[str, Any]

    @property
    def model_path(self) -> str:
        return self.run.path("model")

    def table(self, name: str) -> DataFrame:
        return self.run.read(name)


def _finish_run(run: Run, **report: Any) -> Outcome:
    run.commit(**report)
    logger.info("Stored %s: %s", run.folder, report)
    return Outcome(run, report)


def _is_train() -> Column:
    return F.col("split") == "train"


def train(
    df: DataFrame, output: str, config: TrainingConfig = USER_TRAINING_CONFIG
) -> Outcome:
    """Train on 80% of the usable rows, save the model, and evaluate it on the rest.

    All `predictions` are computed with the model reloaded from storage.
    """
    spark = df.sparkSession
    layout = config.layout
    id_col = config.layout.row_id
    split_df = stratified_split(
        labelled.filter_usable_rows(df, layout), id_col, seed=config.settings.seed
    )
    training_set = config.examples(split_df.where(_is_train()), id_col)
    run = RunStore(spark, output).begin()
    run.write(
        "model",
        model_to_dataframe(spark, training_set.fit(config.settings, config.version)),
    )

    probability = (
        load_model(spark, run.path("model")).probability().alias("probability")
    )
    run.write(
        "predictions",
        repartition_small_scan(split_df, id_col).select(
            id_col, LABEL, "split", probability
        ),
    )
    label_counts_df = metrics.count_labels(
        run.read("predictions").where(~_is_train()), "probability"
    )
    summary, evaluation, class_metrics = run_concurrently(
        spark,
        labelled.summarize(df, layout).first,
        metrics.quality(label_counts_df).first,
        metrics.class_report(label_counts_df).collect,
    )
    return _finish_run(
        run,
        model_version=config.version,
        rows_total=summary.rows_total,
        rows_left_out=summary.rows_total - summary.rows_usable,
        reorder_rate=summary.reorder_rate,
        train_rows=training_set.rows,
        validation_rows=evaluation.rows_used,
        accuracy=_round_metric(evaluation.accuracy),
        roc_auc=_round_metric(evaluation.roc_auc),
        classes=[row.asDict() for row in class_metrics],
    )


def _round_metric(metric: float | None) -> float | None:
    return None if metric is None else round(metric, METRIC_DIGITS)


def train_on_valid_rows(
    files: CsvLines, output: str, config: TrainingConfig = USER_TRAINING_CONFIG
) -> Outcome:
    """Train on all labelled rows of the input files that pass validation, and save the model."""
    spark = files.listing.sparkSession
    layout = config.layout
    id_cols = ["file_name", "line_no"]
    valid_df = good_rows(parse_lines(files.named_csv(), typed=True), layout)
    df = valid_df.select(
        *id_cols, *layout.feature_names, number(F.col(LABEL)).alias(LABEL)
    )
    training_set = config.examples(labelled.filter_usable_rows(df, layout), *id_cols)
    run = RunStore(spark, output).begin()
    run.write(
        "model",
        model_to_dataframe(spark, training_set.fit(config.settings, config.version)),
    )
    return _finish_run(run, model_version=config.version, train_rows=training_set.rows)


def cross_validate(
    df: DataFrame,
    output: str,
    settings: Mapping[str, ForestSettings],
    layout: Layout = USER,
    num_folds: int = 3,
) -> Outcome:
    """Cross-validate forest settings. `predictions` has a `<name>_probability` column for each."""
    spark = df.sparkSession
    id_col = layout.row_id
    fold = F.col("fold")
    folds_df = stratified_folds(
        labelled.filter_usable_rows(df, layout), id_col, num_folds
    )

    def predict_fold(fold_no: int) -> DataFrame:
        training_sets = {
            bags: TrainingSet.prepare(
                folds_df.where(fold != fold_no), layout, id_col, bags=bags
            )
            for bags in {setting.bags for setting in settings.values()}
        }
        probabilities = (
            training_sets[setting.bags]
            .fit(setting, name)
            .probability()
            .alias(f"{name}_probability")
            for name, setting in settings.items()
        )
        return folds_df.where(fold == fold_no).select(
            id_col, LABEL, fold, *probabilities
        )

    prediction_dfs = run_concurrently(
        spark, *(partial(predict_fold, fold_no) for fold_no in range(1, num_folds + 1))
    )
    run = RunStore(spark, output).begin()
    run.write("predictions", reduce(DataFrame.union, prediction_dfs))

    scores = _compute_fold_scores(run.read("predictions"), list(settings))
    aucs = defaultdict(list)
    for score in scores:
        if score["roc_auc"] is not None:
            aucs[score["setting"]].append(score["roc_auc"])
    mean_aucs = {name: fmean(values) for name, values in aucs.items()}
    best_setting = max(mean_aucs, key=mean_aucs.get, default=None)
    return _finish_run(
        run, scores=scores, mean_roc_auc=mean_aucs, best_setting=best_setting
    )


def _compute_fold_scores(
    predictions_df: DataFrame, settings: Sequence[str]
) -> list[dict[str, Any]]:
    by_setting = unpivot(
        make_struct(setting=F.lit(name), probability=F.col(f"{name}_probability"))
        for name in settings
    )
    group_cols = ["setting", "fold"]
    label_counts_df = metrics.count_labels(
        predictions_df.select("*", by_setting), *group_cols, "probability"
    )
    scores_df = metrics.quality(label_counts_df, group_cols).select(
        *group_cols, "accuracy", "roc_auc"
    )
    return [score.asDict() for score in sorted(scores_df.collect())]


def tune_depth(
    df: DataFrame,
    output: str,
    config: TrainingConfig = PRODUCT_TRAINING_CONFIG,
    depths: Sequence[int] = TUNING_DEPTHS,
) -> Outcome:
    """Tune tree depth with early stopping on validation ROC-AUC, and save the best model.

    Each trial's validation predictions are stored as `predictions/max_depth=<depth>`.
    """
    spark = df.sparkSession
    layout = config.layout
    id_col = config.layout.row_id
    split_df = stratified_split(
        labelled.filter_usable_rows(df, layout), id_col, seed=config.settings.seed
    )
    training_set = config.examples(split_df.where(_is_train()), id_col)
    run = RunStore(spark, output).begin()
    validation_df = repartition_small_scan(split_df.where(~_is_train()), id_col)
    trials = []
    for depth in depths:
        model = training_set.fit(
            replace(config.settings, max_depth=depth), config.version
        )
        table = f"predictions/max_depth={depth}"
        run.write(
            table,
            validation_df.select(
                id_col, LABEL, model.probability().alias("probability")
            ),
        )
        evaluation = metrics.quality(
            metrics.count_labels(run.read(table), "probability")
        ).first()
        trials.append(_Trial(depth, model, evaluation.rows_used, evaluation.roc_auc))
        if len(trials) > 1 and trials[-1].merit - trials[-2].merit < MIN_AUC_GAIN:
            break
    best_trial = max(trials, key=lambda trial: trial.merit)
    run.write("model", model_to_dataframe(spark, best_trial.model))
    return _finish_run(
        run,
        train_rows=training_set.rows,
        validation_rows=best_trial.validation_rows,
        trials=[
            {"max_depth": trial.depth, "roc_auc": trial.roc_auc} for trial in trials
        ],
        chosen_depth=best_trial.depth,
    )


@dataclass(frozen=True)
class _Trial:
    depth: int
    model: ReorderModel
    validation_rows: int
    roc_auc: float | None

    @property
    def merit(self) -> float:
        """ROC-AUC, or 0 if the validation set is missing a class, so that all depths tie."""
        return self.roc_auc or 0.0


def split_dataset(df: DataFrame, output: str, layout: Layout) -> Outcome:
    """Write the usable rows to the `rows/split=train` and `rows/split=validation` partitions."""
    run = RunStore(df.sparkSession, output).begin()
    split_df = stratified_split(labelled.filter_usable_rows(df, layout), layout.row_id)
    run.write("rows", split_df, partition_by=["split"])
    counts = Counter(dict(run.read("rows").groupBy("split").count().collect()))
    return _finish_run(
        run, train_rows=counts["train"], validation_rows=counts["validation"]
    )


def fit_scaler(df: DataFrame, output: str, layout: Layout) -> Outcome:
    """Save the feature statistics of the usable rows as `scaler`, for use by `load_scaler`."""
    run = RunStore(df.sparkSession, output).begin()
    usable_df = labelled.filter_usable_rows(df, layout)
    run.write("scaler", feature_statistics(usable_df, layout.feature_names))
    return _finish_run(run, features=layout.feature_names)
