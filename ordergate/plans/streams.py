"""Queries that run a stream over a table to completion and then read its output."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergate.functions.logic import named
from ordergate.functions.times import timestamp_literal
from ordergate.jobs.ingestion import IngestionStore
from ordergate.jobs.prediction_log import PredictionLog
from ordergate.jobs.serving import read_request_statuses
from ordergate.layouts import LABEL, USER
from ordergate.operators.statistics import with_summary
from ordergate.plans.models import candidate_model, live_model
from ordergate.plans.scoring import open_ledger
from ordergate.session import unique_work_folder
from ordergate.sources.tables import stream_table, table_path
from ordergate.streaming import arrivals, live_tables
from ordergate.streaming.runner import AVAILABLE_NOW


def _decision_counts() -> list[Column]:
    return named(predictions=F.count("*"), will_reorder=F.sum("prediction_result"))


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw files as they arrive and return a per-file summary of the output tables."""
    listing_df = stream_table(spark, data_dir, "raw_files")
    output_dir = unique_work_folder(spark, "ingestion")
    lines_path = table_path(data_dir, "raw_lines")
    arrivals.ingest_files(
        listing_df, lines_path, output_dir, AVAILABLE_NOW
    ).awaitTermination()

    store = IngestionStore(spark, output_dir)
    is_bad = F.col("is_bad")
    count_exprs = named(good_rows=F.count_if(~is_bad), bad_rows=F.count_if(is_bad))
    row_counts_df = store.table("rows").groupBy("file_name").agg(*count_exprs)
    alert_counts_df = (
        store.table("alerts").groupBy("file_name").agg(F.count("*").alias("alerts"))
    )
    return (
        with_summary(store.table("statistics"))
        .select("file_name", "rows_total", "criticality")
        .join(row_counts_df, "file_name", "left")
        .join(alert_counts_df, "file_name", "left")
        .fillna(0)
    )


def stream_score_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score files from `good_files` as they arrive and return the logged predictions."""
    files_df = stream_table(spark, data_dir, "good_files")
    output_dir = unique_work_folder(spark, "scoring")
    ledger = open_ledger(spark, data_dir)
    model = live_model(spark, data_dir)
    arrivals.score_files(
        files_df, ledger, model, output_dir, AVAILABLE_NOW
    ).awaitTermination()
    predictions_df = PredictionLog(spark, output_dir).answers()
    return predictions_df.select(
        "file_name",
        "line_no",
        "id",
        "user_id",
        "probability",
        "prediction_result",
        "source",
    )


def stream_ingest_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and score raw files, returning each prediction with its source file and line."""
    listing_df = stream_table(spark, data_dir, "raw_files")
    output_dir = unique_work_folder(spark, "stages")
    lines_path = table_path(data_dir, "raw_lines")
    model = live_model(spark, data_dir)
    queries = arrivals.ingest_and_score(
        listing_df, lines_path, model, output_dir, AVAILABLE_NOW, AVAILABLE_NOW
    )
    for query in queries:
        query.awaitTermination()
    predictions_df = PredictionLog(spark, f"{output_dir}/scoring").answers()
    return predictions_df.select(
        "file_name", "line_no", "good_name", "user_id", "probability", LABEL
    )


def stream_score_with_model_swap(
    spark: SparkSession, data_dir: str, swap_at: date | datetime = date(2025, 3, 15)
) -> DataFrame:
    """Score files arriving before `swap_at` with the live model, then restart with the candidate.

    Return the prediction log aggregated by file and model version.
    """
    files_df = stream_table(spark, data_dir, "good_files")
    output_dir = unique_work_folder(spark, "scoring")
    ledger = open_ledger(spark, data_dir)
    pre_swap_df = files_df.where(F.col("arrived_at") < timestamp_literal(swap_at))
    for input_df, load_model in (
        (pre_swap_df, live_model),
        (files_df, candidate_model),
    ):
        model = load_model(spark, data_dir)
        arrivals.score_files(
            input_df, ledger, model, output_dir, AVAILABLE_NOW
        ).awaitTermination()
    by_file = (
        PredictionLog(spark, output_dir).answers().groupBy("file_name", "model_version")
    )
    return by_file.agg(
        *_decision_counts(), F.avg("probability").alias("mean_probability")
    )


def stream_serve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve requests as they arrive and return each one's status and logged prediction counts."""
    requests_df = stream_table(spark, data_dir, "predict_requests")
    output_dir = unique_work_folder(spark, "serving")
    model = live_model(spark, data_dir)
    arrivals.serve_requests(
        requests_df, model, output_dir, AVAILABLE_NOW
    ).awaitTermination()

    log = PredictionLog(spark, output_dir)
    is_accepted = F.col("verdict") == "accepted"
    counts_df = (
        log.predictions()
        .groupBy("request_id", "model_version")
        .agg(*_decision_counts())
    )
    status_df = read_request_statuses(log, USER).select(
        "request_id", is_accepted.alias("accepted")
    )
    return (
        status_df.join(counts_df, "request_id", "left")
        .select(
            "request_id", "accepted", "predictions", "will_reorder", "model_version"
        )
        .fillna(0)
    )


def stream_daily_reorder_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the reorder rate per day and source as predictions are logged."""
    predictions_df = stream_table(spark, data_dir, "predictions")
    output_dir = unique_work_folder(spark, "daily-rate")
    return live_tables.daily_reorder_rate(
        predictions_df, output_dir, AVAILABLE_NOW
    ).when_done()


def stream_latest_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each user's latest prediction as predictions are logged."""
    predictions_df = stream_table(spark, data_dir, "predictions")
    output_dir = unique_work_folder(spark, "latest")
    return live_tables.latest_predictions(
        predictions_df, output_dir, AVAILABLE_NOW
    ).when_done()


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the invalid row rate over sliding one-hour windows and alert on high rates."""
    stats_df = stream_table(spark, data_dir, "ingestion_stats")
    output_dir = unique_work_folder(spark, "windows")
    return live_tables.quality_windows(stats_df, output_dir, AVAILABLE_NOW).when_done()
