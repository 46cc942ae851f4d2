"""Queries over prediction requests (`predict_requests`) and user-uploaded files (`uploads`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordergate.jobs import serving
from ordergate.jobs.prediction_log import PredictionLog
from ordergate.layouts import LABEL, PRODUCT, USER
from ordergate.model.forest import ReorderModel
from ordergate.operators import requests, uploads
from ordergate.operators.frames import repartition_small_scan
from ordergate.operators.parsing import ParsedFiles, parse_texts
from ordergate.plans.models import live_model, product_model
from ordergate.session import unique_work_folder
from ordergate.sources.csv_files import CsvTexts
from ordergate.sources.tables import read_table


def _read_validated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    requests_df = read_table(spark, data_dir, "predict_requests")
    return requests.validate_records(requests.deduplicate_requests(requests_df))


def _serve(spark: SparkSession, data_dir: str, model: ReorderModel) -> PredictionLog:
    output_dir = unique_work_folder(spark, "serving")
    serving.serve_requests(
        read_table(spark, data_dir, "predict_requests"), model, output_dir
    )
    return PredictionLog(spark, output_dir)


def validate_prediction_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's validation status: accepted, or the rejection reason."""
    return requests.verdicts(_read_validated_records(spark, data_dir))


def request_field_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every invalid field in rejected requests, for reporting to client owners."""
    return requests.field_errors(_read_validated_records(spark, data_dir))


def serve_prediction_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve user-level requests with the live model and return the logged predictions."""
    return (
        _serve(spark, data_dir, live_model(spark, data_dir))
        .answers()
        .select(
            "request_id",
            "record_no",
            *USER.required,
            "source",
            "probability",
            LABEL,
            "model_version",
            "batch_count",
        )
    )


def serve_product_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve product-level requests from legacy clients and return the logged predictions."""
    return (
        _serve(spark, data_dir, product_model(spark, data_dir))
        .answers(PRODUCT)
        .select(
            "request_id",
            "record_no",
            *PRODUCT.required,
            "probability",
            LABEL,
            "source",
            "model_version",
        )
    )


def build_prediction_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve user-level requests and build a JSON response from the log for each accepted one."""
    return serving.read_responses(_serve(spark, data_dir, live_model(spark, data_dir)))


def _uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "uploads"), "upload_id")


def _parse_uploads(spark: SparkSession, data_dir: str) -> ParsedFiles:
    return parse_texts(CsvTexts(_uploads(spark, data_dir), key="upload_id"))


def _score_uploads(
    spark: SparkSession, data_dir: str, model: ReorderModel
) -> DataFrame:
    output_dir = unique_work_folder(spark, "uploads")
    serving.score_uploads(_uploads(spark, data_dir), model, output_dir)
    predictions_df = PredictionLog(spark, output_dir).answers(model.layout)
    return predictions_df.select(
        "upload_id", "line_no", *model.layout.required, LABEL, "probability"
    )


def check_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each upload against both layouts and report any reason it cannot be scored."""
    return uploads.validate_uploads(_parse_uploads(spark, data_dir), USER, PRODUCT)


def preview_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows and the row count of each upload."""
    return uploads.preview(_parse_uploads(spark, data_dir))


def score_user_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score, log and export user-level uploads, and return their predictions."""
    return _score_uploads(spark, data_dir, live_model(spark, data_dir))


def score_product_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score, log and export product-level uploads, and return their predictions."""
    return _score_uploads(spark, data_dir, product_model(spark, data_dir))
