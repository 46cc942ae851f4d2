"""Batch-process prediction requests and uploaded files, each atomically and exactly once."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordergate.jobs.prediction_log import PredictionLog, ScoringSummary
from ordergate.layouts import LABEL, Layout
from ordergate.model.forest import ReorderModel
from ordergate.operators import records, requests, uploads
from ordergate.operators.frames import fits_broadcast
from ordergate.operators.parsing import parse_texts
from ordergate.session import freeze
from ordergate.sources.csv_files import CsvTexts
from ordergate.sources.text_files import write_files

logger = logging.getLogger(__name__)


def read_request_statuses(log: PredictionLog, layout: Layout) -> DataFrame:
    """Read all processed requests. For rejected requests, `verdict` holds the reason."""
    schema = """request_id bigint, verdict string, records int, invalid_records int,
        first_invalid int"""
    return log.read(f"{layout.name}_requests", schema)


def read_responses(log: PredictionLog) -> DataFrame:
    """Return the response to each accepted user-level request, with values exactly as logged."""
    return requests.build_responses(log.answers().where(F.isnotnull("request_id")))


def read_upload_statuses(log: PredictionLog, layout: Layout) -> DataFrame:
    """Read all processed uploads. For rejected uploads, `status` holds the reason."""
    schema = """upload_id bigint, status string, absent_columns array<string>, rows_total bigint,
        rows_invalid bigint"""
    return log.read(f"{layout.name}_uploads", schema)


def get_export_folder(log: PredictionLog, layout: Layout) -> str:
    """Return the folder where accepted uploads are exported as `predictions_<upload_id>.csv`."""
    return f"{log.root}/{layout.name}_exports"


def serve_requests(
    requests_df: DataFrame, model: ReorderModel, output: str
) -> ScoringSummary | None:
    """Process the requests not yet in the log at `output`. Return None if there are none.

    The model's features determine the expected request body schema.
    """
    layout = model.layout
    log = PredictionLog(requests_df.sparkSession, output)
    run = log.begin()
    table = f"{layout.name}_requests"
    processed_df = log.keys(table, "request_id bigint")
    new_df = requests.deduplicate_requests(requests_df).join(
        processed_df, "request_id", "left_anti"
    )
    validated_df = freeze(requests.validate_records(new_df, layout).drop("errors"))
    if validated_df.isEmpty():
        logger.info("No request waits for an answer")
        return None
    return log.commit(
        run,
        model.predict(requests.accepted_records(validated_df, layout), LABEL),
        model,
        ["request_id", "record_no", "batch_count"],
        lambda: run.write(table, requests.verdicts(validated_df)),
    )


def score_uploads(
    uploads_df: DataFrame, model: ReorderModel, output: str
) -> ScoringSummary | None:
    """Score, log and export the uploads not yet in the log. Return None if there are none."""
    layout = model.layout
    log = PredictionLog(uploads_df.sparkSession, output)
    run = log.begin()
    files = CsvTexts(uploads_df.select("upload_id", "csv_text"), key="upload_id")
    table = f"{layout.name}_uploads"
    parsed = parse_texts(files.without(log.keys(table, "upload_id bigint")))
    parsed = parsed.with_files(freeze(parsed.files))
    if parsed.files.isEmpty():
        logger.info("No upload waits for scoring")
        return None

    # To parse rows only once, score all valid rows, then validate each upload from their count.
    origin_cols = ["upload_id", "line_no"]
    rows_df = uploads.read_complete_records(parsed, layout)
    scorable_df = records.filter_scorable(
        rows_df, layout, *origin_cols, *uploads.EXPORT_COLUMNS
    )
    scored_df = freeze(model.predict(scorable_df, LABEL))
    counts_df = scored_df.groupBy("upload_id").agg(F.count("*").alias(layout.name))
    statuses_df = freeze(uploads.validate_from_counts(parsed, counts_df, layout))
    rejected_df = statuses_df.where(F.col("status") == "invalid_rows").select(
        "upload_id"
    )
    if fits_broadcast(rejected_df, F.lit(8)):
        rejected_df = F.broadcast(rejected_df)
    accepted_df = scored_df.join(rejected_df, "upload_id", "left_anti")
    return log.commit(
        run,
        accepted_df.withColumn("source", F.lit(records.WEBAPP)),
        model,
        origin_cols,
        lambda: run.write(table, statuses_df),
        lambda: write_files(
            uploads.export_lines(accepted_df, layout), get_export_folder(log, layout)
        ),
    )
