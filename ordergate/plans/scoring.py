"""Queries over the good folder (`good_files`) and the ledger of scored files (`score_ledger`)."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergate.functions.logic import named
from ordergate.jobs import scoring
from ordergate.jobs.prediction_log import PredictionLog
from ordergate.layouts import LABEL, USER
from ordergate.operators import pending, records
from ordergate.operators.frames import repartition_small_scan
from ordergate.operators.parsing import ParsedFiles
from ordergate.plans.models import live_model
from ordergate.session import unique_work_folder
from ordergate.sources.csv_files import CsvTexts
from ordergate.sources.ledger import Ledger, parse_ledger_entries
from ordergate.sources.store import RunStore
from ordergate.sources.tables import read_table


def open_ledger(spark: SparkSession, data_dir: str) -> Ledger:
    """Open the stored ledger with a new directory for appended entries."""
    return Ledger(
        spark,
        unique_work_folder(spark, "ledger"),
        read_table(spark, data_dir, "score_ledger"),
    )


def _read_good_files(spark: SparkSession, data_dir: str) -> CsvTexts:
    return CsvTexts(
        repartition_small_scan(read_table(spark, data_dir, "good_files"), "file_name")
    )


def _read_ledger_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_ledger_entries(read_table(spark, data_dir, "score_ledger"))


def _parse_pending_files(spark: SparkSession, data_dir: str) -> ParsedFiles:
    return pending.parse_pending(
        _read_good_files(spark, data_dir), _read_ledger_names(spark, data_dir)
    )


def score_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run scheduled scoring and return the logged predictions."""
    output_dir = unique_work_folder(spark, "scoring")
    model = live_model(spark, data_dir)
    scoring.score_files(
        _read_good_files(spark, data_dir),
        open_ledger(spark, data_dir),
        model,
        output_dir,
    )
    predictions_df = PredictionLog(spark, output_dir).answers()
    return predictions_df.select(
        "file_name",
        "line_no",
        *USER.required,
        "probability",
        LABEL,
        "source",
        "model_version",
    )


def resume_scoring_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure before the ledger update, rerun, and return stored row counts per file."""
    files = _read_good_files(spark, data_dir)
    model = live_model(spark, data_dir)
    ledger = open_ledger(spark, data_dir)
    log = PredictionLog(spark, unique_work_folder(spark, "scoring"))
    pending_df = files.named_csv().without(ledger.names()).listing.select("file_name")
    scoring.score_pending_files(files, ledger, model, log)
    scoring.score_files(files, ledger, model, log.root)

    agg_exprs = named(predictions=F.count("*"), will_reorder=F.sum("prediction_result"))
    log_counts_df = log.predictions().groupBy("file_name").agg(*agg_exprs)
    ledger_counts_df = (
        ledger.names().groupBy("file_name").agg(F.count("*").alias("ledger_entries"))
    )
    return (
        pending_df.join(log_counts_df, "file_name", "left")
        .join(ledger_counts_df, "file_name", "left")
        .fillna(0)
    )


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pending files in scoring order and flag those that will be skipped."""
    return pending.build_queue(_parse_pending_files(spark, data_dir))


def build_scoring_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write request bodies for the pending files and return the request records per file."""
    files = _read_good_files(spark, data_dir)
    output_dir = unique_work_folder(spark, "requests")
    batches_df = scoring.write_request_bodies(
        files, _read_ledger_names(spark, data_dir), output_dir
    )
    return records.merge_batches_per_file(batches_df)


def scoring_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append pending rows that cannot be scored to the quarantine table and return the table."""
    rejected_df = records.rejects(
        records.read_scheduled_records(_parse_pending_files(spark, data_dir))
    )
    store = RunStore(spark, unique_work_folder(spark, "quarantine"))
    return store.append("rejects", rejected_df, once_per=["file_name", "line_no"])


def update_score_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add pending files eligible for scoring to the ledger and return its distinct file names."""
    ledger = open_ledger(spark, data_dir)
    first_entry = F.min("entry_no")
    ledger.add(
        _parse_pending_files(spark, data_dir).where(records.has_features()).files
    )
    by_file_name = ledger.names().groupBy("file_name")
    return by_file_name.agg(
        *named(added=first_entry.isNull(), first_entry_no=first_entry)
    )


def audit_score_ledger(
    spark: SparkSession, data_dir: str, now: date | datetime = date(2025, 4, 1)
) -> DataFrame:
    """Reconcile the good folder with the ledger."""
    return pending.audit_ledger(
        read_table(spark, data_dir, "good_files"),
        _read_ledger_names(spark, data_dir),
        now,
    )
